"""Quality scores by a support vector machine over naive Bayes features.

A text is described by which character n-grams it holds, and by whether it says a
word twice or three times running, whatever the word.  Each of these is scaled
by the log ratio of how often good and poor texts hold it, so that telling
n-grams weigh more from the start; a linear model with hinge loss is then fitted
by dual coordinate descent, and its margins are turned into probabilities by a
logistic curve fitted to texts that it has not seen.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from shortfall.llm.ngrams import codes
from shortfall.llm.texts import Words, flat, slices

NGRAM = 4
BUCKETS = 1 << 16
FEATURES = BUCKETS + 2  # a word said twice, and three times, running
SAMPLE_ROWS = 8000  # labelled texts that a model is fitted to, about
PENALTY = 1.0  # of a unit of hinge loss, against the size of the weights
PASSES = 12


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray  # of each n-gram, log ratio included
    scale: np.ndarray  # squared log ratios, for the length of a text's vector
    bias: float
    slope: float  # of the logistic curve over margins
    shift: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of good quality of each whole text."""
        margins = [np.zeros(0)]
        for part in slices(texts):
            margins.append(np.array([self._margin(grams) for grams in _held(part)]))
        return 1 / (1 + np.exp(-np.clip(self.slope * np.concatenate(margins) + self.shift, -30, 30)))

    def _margin(self, grams: np.ndarray) -> float:
        length = np.sqrt(self.scale[grams].sum())
        return self.weights[grams].sum() / (length or 1.0) + self.bias


def _held(texts: pa.Array) -> list[np.ndarray]:
    """The distinct features that each text holds."""
    data, bounds = flat(texts)
    grams = codes(data, NGRAM, BUCKETS)
    words = Words.find(data, bounds)
    hashes, text = words.hashes(data), np.repeat(np.arange(len(texts)), np.diff(words.first))
    again = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    running = np.zeros((len(texts), 2), bool)
    running[text[1:][again], 0] = True
    running[text[2:][again[1:] & again[:-1]], 1] = True
    seen, held = np.zeros(BUCKETS, bool), []
    for row, (start, end) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
        # A text shorter than an n-gram is one itself, whatever text comes next.
        inside = grams[start:end - NGRAM + 1] if end - start >= NGRAM else codes(data[start:end], NGRAM, BUCKETS)[:1]
        seen[inside] = True
        distinct = np.flatnonzero(seen) if len(inside) > BUCKETS // 16 else np.unique(inside)
        held.append(np.append(distinct, BUCKETS + np.flatnonzero(running[row])))
        seen[inside] = False
    return held


@F.arrow_udf(BinaryType())
def _features(texts: pa.Array) -> pa.Array:
    """:func:`_held` of a column of whole texts, as 32-bit integers; a text of any length has at most ``FEATURES``."""
    return pa.array([held.astype(np.int32).tobytes() for part in slices(texts) for held in _held(part)], pa.binary())


def _descend(rows: list[np.ndarray], ratio: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and bias of least hinge loss, by dual coordinate descent.

    A row holds the log ratios of its features, scaled to length 1.  It has one
    dual variable between 0 and the penalty.  A step solves for one of them
    exactly and moves the weights along that row alone.
    """
    weights, bias = np.zeros(FEATURES), 0.0
    sign = np.where(good, 1.0, -1.0)
    # Either class counts as much as the other in total.
    cost = PENALTY * np.where(good, 0.5 / max(good.mean(), 1e-9), 0.5 / max(1 - good.mean(), 1e-9))
    dual = np.zeros(len(rows))
    order = np.random.default_rng(7)
    for _ in range(PASSES):
        for i in order.permutation(len(rows)):
            where, value = rows[i], _scaled(ratio, rows[i])
            slack = sign[i] * (weights[where] @ value + bias) - 1
            moved = min(max(dual[i] - slack / 2, 0.0), cost[i])  # rows have length 1, and 1 for the bias
            if moved != dual[i]:
                step = (moved - dual[i]) * sign[i]
                weights[where] += step * value
                bias += step
                dual[i] = moved
    return weights, bias


def _scaled(ratio: np.ndarray, grams: np.ndarray) -> np.ndarray:
    return ratio[grams] / (np.linalg.norm(ratio[grams]) or 1.0)


def _logistic(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the curve that turns margins into probabilities, by Newton's method."""
    x = np.column_stack([margins, np.ones(len(margins))])
    found = np.array([1.0, 0.0])
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ found, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        found = found - np.linalg.solve(hessian, x.T @ (p - target) + 1e-3 * (found - [1.0, 0.0]))
    return max(float(found[0]), 1e-3), float(found[1])


def _fit(sample: pd.DataFrame) -> pd.DataFrame:
    sample = sample.sort_values("doc_id", kind="stable")
    rows = [np.frombuffer(held, np.int32) for held in sample["held"]]
    good = sample["quality"].to_numpy() == 1
    counts = np.ones((2, FEATURES))
    for grams, is_good in zip(rows, good):
        counts[int(is_good), grams] += 1
    share = counts / counts.sum(axis=1, keepdims=True)
    ratio = np.log(share[1] / share[0])
    test = np.arange(len(rows)) % 5 == 4
    if len(rows) < 10 or min(good[test].sum(), (~good[test]).sum()) == 0:
        test[:] = True
    train = ~test if not test.all() else test
    weights, bias = _descend([r for r, t in zip(rows, train) if t], ratio, good[train])
    margins = np.array([weights[r] @ _scaled(ratio, r) + bias for r in rows])
    slope, shift = _logistic(margins[test], good[test])
    return pd.DataFrame({"weights": [weights * ratio], "scale": [ratio * ratio], "bias": [bias],
                         "slope": [slope], "shift": [shift]})


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit a model to about ``rows`` documents with a ``quality`` label, chosen by a hash of their ids.

    The sample has a fixed number of rows, and only the features of each text are
    sent to the task that fits the model, so its memory is bounded however long the
    texts are.  With fewer than 10 rows, or too few of either label, the logistic
    curve is fitted to the rows that the weights come from.  Without labels every
    text scores one half.
    """
    labels = labels.filter(F.col("quality").isNotNull()).select("doc_id", "quality")
    share = min(1.0, rows / max(labels.count(), 1))
    chosen = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(  # about `rows` rows at any size
        "doc_id", "quality", _features("text").alias("held"))
    found = (sample.groupBy().applyInPandas(
        _fit, "weights array<double>, scale array<double>, bias double, slope double, shift double").collect())
    if not found:
        return QualityModel(np.zeros(FEATURES), np.zeros(FEATURES), 0.0, 1.0, 0.0)
    r = found[0]
    return QualityModel(np.array(r["weights"]), np.array(r["scale"]), r["bias"], r["slope"], r["shift"])


def quality_score(text: Column | str, model: QualityModel) -> Column:
    """Probability that a whole text is of good quality; a null text scores as an empty one."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts), pa.float64())

    return score(text)


def score_quality(docs: DataFrame, labels: DataFrame, held_out: Column, least: float = 0.3) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every document.

    The model learns from labels outside ``held_out`` alone, and a score depends
    on the text alone.  ``predicted`` is 1 from a score of ``least`` on.
    """
    model = fit_quality(docs, labels.filter(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), quality_score("text", model).alias("score"))
            .withColumn("predicted", (F.col("score") >= least).cast("int")))
