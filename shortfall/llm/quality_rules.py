"""Quality rules per document, stricter on hosts whose documents often fail.

A document that is too short, mostly repeats itself, or has too many symbols or
repeated lines is refused.  How many symbols and repeated lines are too many
depends on the host: the limits are tighter where documents fail more often than
in the whole corpus, and wider where they hardly ever fail.  A host's failure rate
is estimated with a beta prior fitted to all hosts, so a host with few documents
isn't judged on them alone, and hosts that differ by chance only are treated alike.
Documents without symbols and repeated lines are never refused for their host.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shortfall.llm.texts import Words, flat, mix, slices
from shortfall.operators.joins import keyed_join
from shortfall.session import checkpoint_dir

WINDOW = 8  # words
SYMBOLS = "#*$%&|<>"
WHITE = " \t\n\r\x0b\x0c"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Limits:
    """Limits of the rules; shares are in percent."""

    least_words: int = 20
    repeated_words: int = 30
    symbols: int = 10  # of a document's word characters
    repeated_lines: int = 30
    rare_failures: int = 5  # of a host's documents, for its limits to be wider
    host_leeway: int = 5  # times that a host's record tightens or widens the limits of symbols and lines, at most


def _repeated_words(data: np.ndarray, words: Words) -> np.ndarray:
    """For each word, whether it lies in a window of words that its text holds twice or more."""
    hashes, count = words.hashes(data), len(words.start)
    covered = np.zeros(count + 1, np.int64)
    if count < WINDOW:
        return covered[:-1] > 0
    windows = np.zeros(count - WINDOW + 1, np.uint64)
    for i in range(WINDOW):
        windows = mix(windows + hashes[i:i + len(windows)])
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    inside = np.flatnonzero(text[:len(windows)] == text[WINDOW - 1:])
    keys = windows[inside] + mix(text[inside].astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys)
    same = np.diff(keys[order]) == 0
    twice = np.zeros(len(keys), bool)
    twice[order[1:]] |= same
    twice[order[:-1]] |= same
    np.add.at(covered, inside[twice], 1)
    np.add.at(covered, inside[twice] + WINDOW, -1)
    return np.cumsum(covered)[:-1] > 0


def _measure(texts: pa.Array) -> dict[str, np.ndarray]:
    data, bounds = flat(texts)
    words = Words.find(data, bounds)

    def per_text(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(flags)))
        return total[edges[1:]] - total[edges[:-1]]

    visible = ~((data == 32) | ((data >= 9) & (data <= 13)))
    lines = [[line for line in (text or "").split("\n") if line.strip(WHITE)] for text in texts.to_pylist()]
    n_lines = np.array([len(x) for x in lines], np.int64)
    return {
        "n_words": np.diff(words.first),
        "word_chars": per_text(visible & (data & 0xC0 != 0x80), bounds),
        "n_symbols": per_text(np.isin(data, [ord(c) for c in SYMBOLS]), bounds),
        "n_lines": n_lines,
        "n_dup_lines": n_lines - np.array([len(set(x)) for x in lines], np.int64),
        "n_repeat_words": per_text(_repeated_words(data, words), words.first),
    }


@F.arrow_udf(StructType([StructField(name, LongType()) for name in MEASURES]))
def measures(texts: pa.Array) -> pa.Array:
    """The counts that the rules look at, of each whole text; all 0 for null.

    Words are runs of anything but ASCII white space.  A repeated line equals an
    earlier one that holds a word.
    """
    parts = [_measure(part) for part in slices(texts)]
    columns = [np.concatenate([p[name] for p in parts]) if parts else np.zeros(0, np.int64) for name in MEASURES]
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], list(MEASURES))


def refused(m: Column, limits: Limits) -> Column:
    """Faults for which a document always goes."""
    return ((m["n_words"] < limits.least_words)
            | (100 * m["n_repeat_words"] > limits.repeated_words * m["n_words"]))


def doubtful(m: Column, limits: Limits, tolerance: Column | int = 1) -> Column:
    """Faults for which a document goes unless its host's ``tolerance`` covers them.

    The tolerance multiplies odds, not shares, so no host may send symbols only.
    """
    def beyond(part: Column, whole: Column, percent: int) -> Column:
        return (100 - percent) * part > percent * tolerance * (whole - part)

    return (beyond(m["n_symbols"], m["word_chars"], limits.symbols)
            | beyond(m["n_dup_lines"], m["n_lines"], limits.repeated_lines))


def host_verdicts(judged: DataFrame, limits: Limits) -> DataFrame:
    """``host, failure_rate, tolerance`` from one row per document with ``host`` and ``failed``.

    The beta prior has the mean of all documents and the variance between hosts
    that is left once chance is taken out (method of moments).  The tolerance
    is the corpus's failure rate over the host's.  It exceeds 1 only where failures
    are rare, as one large bad host would else widen the limits of all others.
    """
    hosts = (judged.groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("failed").cast("long")).alias("failures"))
             .checkpoint())  # a row per host, so that texts aren't measured again for each use
    rate = F.col("failures") / F.col("n")
    total = hosts.agg(F.count("*").alias("hosts"), F.sum("n").alias("n"), F.sum("failures").alias("failures"),
                      F.sum(F.col("n") * rate * rate).alias("squares"),
                      F.sum(F.col("n").cast("double") * F.col("n")).alias("n_squares")).first()
    n = max(total["n"] or 0, 1)
    mean = (total["failures"] or 0) / n
    chance = total["hosts"] - 1
    room = n - (total["n_squares"] or 0) / n - chance
    likeness = 0.0  # of documents of one host
    if 0 < mean < 1 and room > 0:
        spread = (total["squares"] - n * mean * mean) / (mean * (1 - mean))
        likeness = min(max((spread - chance) / room, 0.0), 0.5)
    own = F.col("n") * likeness / (F.col("n") * likeness + (1 - likeness))
    shrunk = mean + (rate - mean) * own
    most = F.when(100 * shrunk <= limits.rare_failures, float(limits.host_leeway)).otherwise(1.0)
    tolerance = F.coalesce(F.try_divide(F.lit(float(mean)), shrunk), F.lit(1.0))
    return hosts.select("host", shrunk.alias("failure_rate"),
                        F.greatest(F.lit(1 / limits.host_leeway), F.least(most, tolerance)).alias("tolerance"))


def judge_documents(docs: DataFrame, limits: Limits = Limits(), host: str = "source") -> DataFrame:
    """``doc_id``, the measures, ``base_failed``, ``failure_rate`` of the host, and ``kept``, for every document.

    Documents without a host share one group.  A null or empty text has no
    words and fails.  Repeated rows are judged alike, each with its own row.
    """
    checkpoint_dir(docs.sparkSession)
    m = F.col("m")
    judged = (docs.select("doc_id", F.coalesce(host, F.lit("")).alias("host"), measures("text").alias("m"))
              .select("doc_id", "host", "m", refused(m, limits).alias("base_failed"))
              .withColumn("failed", F.col("base_failed") | doubtful(m, limits))
              .checkpoint())  # narrow rows, so that texts are measured once
    return judged.join(host_verdicts(judged, limits), "host").select(
        "doc_id", "m.*", "base_failed", "failure_rate",
        (~F.col("base_failed") & ~doubtful(m, limits, F.col("tolerance"))).alias("kept"))


def keep_good(docs: DataFrame, limits: Limits = Limits(), host: str = "source") -> DataFrame:
    """The documents that the rules keep, given their hosts' records, with all their columns."""
    checkpoint_dir(docs.sparkSession)
    m = F.col("_found")
    # Not deterministic, for Spark: else it would measure a text again for each use of a count.
    found = docs.withColumn("_found", measures.asNondeterministic()("text")).withColumn("_host", F.coalesce(host, F.lit("")))
    judged = found.select(F.col("_host").alias("host"), (refused(m, limits) | doubtful(m, limits)).alias("failed"))
    special = host_verdicts(judged, limits).filter("tolerance <> 1").select(
        F.col("host").alias("_host"), F.col("tolerance").alias("_tolerance"))
    sound = keyed_join(found.filter(~refused(m, limits)), special, "_host", "left")
    return sound.filter(~doubtful(m, limits, F.coalesce("_tolerance", F.lit(1.0)))).select(*docs.columns)
