"""Language of texts by the nearest of several centroids per language.

A text becomes a vector of its letter n-grams, weighted by inverse document
frequency and scaled to length 1.  The texts of one language aren't one cloud -
short notes, lists and prose differ - so each language gets several centroids,
found by spherical k-means.  A text takes the language of the centroid with the
largest cosine; one that is far from all of them is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortfall.llm.ngrams import count_matrix, letters_only
from shortfall.llm.texts import slices
from shortfall.session import checkpoint_dir

NGRAM = 3
BUCKETS = 1 << 13
CENTROIDS = 4  # per language
SAMPLE_ROWS = 1500  # texts of each language that a model is fitted to, about
SIZES = 24  # classes of text length: powers of two of the number of n-grams
SLACK = 0.25  # share of the usual cosine of a text's length class below which it is rejected
SHORT = 5  # length classes that are too short to tell, where only a cosine of 0 is rejected
UNKNOWN = "und"

_BATCH_BYTES = 1 << 18  # keeps the dense rows of a batch small


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]  # of each centroid
    centroids: np.ndarray
    idf: np.ndarray
    least: np.ndarray  # smallest accepted cosine by length class

    def nearest(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(centroid, cosine, near)`` of each text; ``near`` is false for rejected ones."""
        found = [(np.zeros(0, np.int64), np.zeros(0), np.zeros(0, bool))]
        for part in slices(texts, _BATCH_BYTES):
            for start in range(0, len(part), 256):
                vectors, sizes = _vectors(part.slice(start, 256), self.idf)
                cosines = vectors @ self.centroids.T
                best = cosines.argmax(axis=1)
                cosine = cosines[np.arange(len(best)), best].astype(np.float64)
                found.append((best, np.clip(cosine, 0, 1), (cosine > 0) & (cosine >= self.least[sizes])))
        return tuple(np.concatenate(x) for x in zip(*found))


def _vectors(texts: pa.Array, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors of texts, and the length class of each."""
    counts = count_matrix(*letters_only(texts), NGRAM, BUCKETS)
    sizes = np.log2(1 + counts.sum(axis=1)).astype(np.int64).clip(0, SIZES - 1)
    vectors = np.sqrt(counts) * idf
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(length > 0, length, 1), sizes


def _document_frequencies(rows: pd.DataFrame) -> pd.DataFrame:
    """Number of a language's sample texts, and of those that hold each n-gram."""
    held = sum((count_matrix(*letters_only(part), NGRAM, BUCKETS) > 0).sum(axis=0)
               for part in slices(pa.array(rows["text"], pa.string()), _BATCH_BYTES))
    return pd.DataFrame({"n": [len(rows)], "held": [np.broadcast_to(held, BUCKETS).astype(np.int64)]})


def _cluster(rows: pd.DataFrame, idf: np.ndarray) -> pd.DataFrame:
    """Centroids of one language by spherical k-means, and the least usual cosine by length class."""
    parts = [_vectors(part, idf) for part in slices(pa.array(rows["text"], pa.string()), _BATCH_BYTES)]
    vectors, sizes = (np.concatenate(x) for x in zip(*parts))
    # Starting points: evenly spaced in order of likeness to the mean.
    order = np.argsort(vectors @ vectors.mean(axis=0), kind="stable")
    centroids = vectors[order[np.linspace(0, len(order) - 1, min(CENTROIDS, len(order))).astype(int)]]
    for _ in range(10):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        for k in range(len(centroids)):
            if (nearest == k).any():
                total = vectors[nearest == k].sum(axis=0)
                centroids[k] = total / max(np.linalg.norm(total), 1e-9)
    cosine = (vectors @ centroids.T).max(axis=1)
    usual = [float(np.quantile(cosine[sizes == s], 0.05)) if (sizes == s).any() else np.nan for s in range(SIZES)]
    return pd.DataFrame({"lang": rows["lang"].iloc[0], "centroid": list(centroids), "usual": [usual] * len(centroids)})


def fit_languages(docs: DataFrame, rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Fit a model to about ``rows`` labelled texts of each ``lang``, chosen by a hash of their ids.

    Rows without a language or a letter teach nothing.  Each language's sample
    is clustered in a task of its own; only centroids and n-gram statistics,
    whose size doesn't depend on the data, come to the driver.
    """
    checkpoint_dir(docs.sparkSession)
    labelled = docs.filter(F.col("lang").isNotNull()).select("doc_id", "text", "lang")
    share = F.create_map(*[F.lit(x) for r in labelled.groupBy("lang").count().collect()
                           for x in (r["lang"], min(1.0, rows / r["count"]))] or [F.lit(""), F.lit(0.0)])
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    sample = labelled.filter((chance < share[F.col("lang")]) & F.col("text").rlike(r"\p{L}")).checkpoint()
    found = sample.groupBy("lang").applyInPandas(_document_frequencies, "n long, held array<long>").collect()
    n = sum(r["n"] for r in found)
    held = sum((np.array(r["held"]) for r in found), np.zeros(BUCKETS))
    idf = np.log((1 + n) / (1 + held)).astype(np.float32) + np.float32(0.01)
    clusters = (sample.groupBy("lang").applyInPandas(
        lambda group: _cluster(group, idf), "lang string, centroid array<float>, usual array<double>").collect())
    clusters.sort(key=lambda r: (r["lang"], r["centroid"]))
    usual = np.array([r["usual"] for r in clusters], float).reshape(-1, SIZES)
    least = np.array([np.nanmin(column) if not np.isnan(column).all() else np.nan for column in usual.T])
    known = np.flatnonzero(~np.isnan(least))
    least = np.interp(np.arange(SIZES), known, least[known]) if len(known) else np.zeros(SIZES)
    least[:SHORT] = 0
    return LanguageModel([r["lang"] for r in clusters],
                         np.array([r["centroid"] for r in clusters], np.float32).reshape(-1, BUCKETS),
                         idf, SLACK * least)


def predicted_language(text: Column | str, model: LanguageModel) -> Column:
    """``lang_pred, score, near`` of a whole text.

    ``lang_pred`` is ``und`` and ``score`` 0 for a null text, one without a
    letter, and where the model knows no language; ``near`` is then false.
    """
    if not model.languages:
        return F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("near"))
    names = np.array(model.languages, object)

    @F.arrow_udf("lang_pred string, score double, near boolean")
    def predict(texts: pa.Array) -> pa.Array:
        best, cosine, near = model.nearest(texts)
        return pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(cosine), pa.array(near)],
                                          ["lang_pred", "score", "near"])

    text = F.col(text) if isinstance(text, str) else text
    nothing = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("near"))
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), predict(text)).otherwise(nothing)


def identify_languages(docs: DataFrame, held_out: Column) -> DataFrame:
    """``doc_id, held_out, lang_pred, score, rejected`` of every document.

    The model learns from the labelled documents outside ``held_out``; the
    label of a document takes no part in its own prediction.
    """
    model = fit_languages(docs.filter(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), predicted_language("text", model).alias("found"))
            .select("doc_id", "held_out", "found.lang_pred", "found.score", (~F.col("found.near")).alias("rejected")))


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents that are near a known language, with all their columns.

    Without any labelled text no language is known, so all documents stay.
    Else null texts and those without a letter go.
    """
    model = fit_languages(docs)
    return docs.filter(predicted_language(docs["text"], model)["near"]) if model.languages else docs
