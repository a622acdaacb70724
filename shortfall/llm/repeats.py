"""Runs of words that repeat with a fixed period, four times or more, and documents without the repeats.

Scraped pages and generated text get stuck: a word, a sentence or a table row
comes again and again.  A *run* is a stretch in which words ``period`` apart are
the same, and that can't be made longer.

Periods are searched by octaves, from *boundaries* that lie no further apart than a
period.  Boundaries in a row that the same period follows three times are in one
run, and are solved as one tile: their surroundings.  How far the text after the
first boundary matches itself when shifted by each period, and how far the text
before it does, are two Z-functions; together they give the part of every run that
lies in the tile.  Multiples of a period repeat the same words, so they aren't solved
again.  Parts of a run overlap by a period at least, and are stitched together by
document and period.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shortfall.llm.texts import Words, flat, mix, slices
from shortfall.session import work_dir

TIMES = 4  # that a run repeats its first period, itself included
LEAST = 6  # words in a run
PRIME, BASE = (1 << 31) - 1, 1_000_003  # of the hash that finds tiles worth solving
CHUNK = 1 << 20  # pairs of boundary and period compared at once


def _word_ids(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(ids, first)``: a number for each word of the texts, the same for the same word, and each text's first word."""
    data, bounds = flat(texts)
    words = Words.find(data, bounds)
    if not len(words.start):
        return np.zeros(0, np.int64), words.first
    letters = data[~((data == 32) | ((data >= 9) & (data <= 13)))]
    ends = np.concatenate(([0], np.cumsum(words.end - words.start))).astype(np.int64)
    spelled = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(words.start), [None, pa.py_buffer(ends), pa.py_buffer(letters)])
    return spelled.dictionary_encode().indices.to_numpy().astype(np.int64), words.first


def _powers(count: int) -> np.ndarray:
    """``BASE`` to the power of 0, 1, 2, ... modulo ``PRIME``."""
    powers = np.ones(1, np.int64)
    while len(powers) < count:
        powers = np.concatenate([powers, powers * (int(powers[-1]) * BASE % PRIME) % PRIME])
    return powers[:count]


def z_function(s: list[int]) -> np.ndarray:
    """How many elements of ``s`` match from each place on with those from its start on."""
    n = len(s)
    z = [0] * n
    left = right = 0
    for i in range(1, n):
        k = min(right - i, z[i - left]) if i < right else 0
        while i + k < n and s[k] == s[i + k]:
            k += 1
        z[i] = k
        if i + k > right:
            left, right = i, i + k
    return np.array(z, np.int64)


def _solve(words: np.ndarray, boundary: int, last: int, octave: int) -> list[tuple[int, int, int]]:
    """``(period, start, end)`` of all that repeats around the boundary, up to the ``last`` one, with a period of the octave."""
    begin, end = max(boundary - octave, 0), min(last + 7 * octave, len(words))
    after = z_function(words[boundary:end].tolist())
    before = words[begin:boundary][::-1].tolist()
    ahead = words[begin:min(boundary + 2 * octave, end)][::-1].tolist()
    matches = z_function([*before, -1, *ahead])[len(before) + 1:]
    periods = np.arange(1, min(2 * octave, len(after)))
    starts = boundary - matches[len(ahead) - len(before) - periods]
    ends = boundary + periods + after[periods]
    alive = after[periods] >= periods
    found = []
    while alive.any():
        k = int(alive.argmax())  # the smallest period left; its multiples repeat the same words
        if periods[k] >= octave:
            found.append((int(periods[k]), int(starts[k]), int(ends[k])))
        alive &= (periods % periods[k] != 0) | (starts < starts[k]) | (ends > ends[k])
        alive[k] = False
    return [(period, start, stop) for period, start, stop in found
            # Where the tile cuts a run off, its neighbours know the rest.
            if stop - start >= max(LEAST, TIMES * period) or (start == begin > 0 or stop == end < len(words))]


def _in_a_row(boundaries: np.ndarray, periods: np.ndarray, text: np.ndarray) -> Iterator[tuple[int, int]]:
    """First and last of the boundaries that follow each other in one text, with the same period."""
    order = np.lexsort((boundaries, periods))
    boundaries, periods = boundaries[order], periods[order]
    breaks = (np.diff(boundaries) != 1) | (np.diff(periods) != 0) | (np.diff(text[boundaries]) != 0)
    edges = np.flatnonzero(np.concatenate(([True], breaks, [True]))) if len(boundaries) else np.zeros(1, np.int64)
    return zip(boundaries[edges[:-1]].tolist(), boundaries[edges[1:] - 1].tolist())


def run_parts(ids: np.ndarray, first: np.ndarray) -> dict[int, set[tuple[int, int, int]]]:
    """``period, start, end`` of parts of runs, by text; each run is the union of parts that overlap by its period."""
    powers = _powers(len(ids) + 1)
    sums = np.concatenate(([0], np.cumsum((mix(ids.astype(np.uint64)) % np.uint64(PRIME)).astype(np.int64) * powers[:-1] % PRIME)))
    lengths, parts = np.diff(first), {}
    reach = np.zeros(len(ids), np.int64)  # the furthest end of all parts found that start at a word or before it
    octave = 1
    while (long := np.flatnonzero(lengths >= max(LEAST, TIMES * octave))).size:
        # A run holds three periods from some boundary on, as boundaries are no further apart than a period.
        counts = (lengths[long] - 3 * octave) // octave + 1
        text = np.repeat(long, counts)
        offset = (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)) * octave
        rows = max(CHUNK // octave, 1)
        tiles, repeated = [], []
        for at in range(0, len(text), rows):
            begin = first[text[at:at + rows]] + offset[at:at + rows]
            room = (first[text[at:at + rows] + 1] - begin) // 3
            for lowest in range(octave, 2 * octave, CHUNK):
                period = np.arange(lowest, min(2 * octave, lowest + CHUNK))
                there = np.minimum(begin[:, None] + period, len(ids) - 1)
                row, column = np.nonzero((ids[there] == ids[begin][:, None]) & (period <= room[:, None]))
                # What lies in a run with a smaller period can only repeat that one.
                new = reach[begin[row]] < begin[row] + 3 * period[column]
                row, p = row[new], period[column[new]]
                b = begin[row]
                same = (sums[b + 2 * p] - sums[b]) % PRIME * powers[p] % PRIME == (sums[b + 3 * p] - sums[b + p]) % PRIME
                tiles.append(row[same] + at)
                repeated.append(p[same])
        for tile, last in _in_a_row(np.concatenate(tiles), np.concatenate(repeated), text):
            number = int(text[tile])
            found = _solve(ids[first[number]:first[number + 1]], int(offset[tile]), int(offset[last]), octave)
            if found:
                parts.setdefault(number, set()).update(found)
            for _, start, end in found:
                reach[first[number] + start] = max(reach[first[number] + start], first[number] + end)
        np.maximum.accumulate(reach, out=reach)
        octave *= 2
    return parts


def _digest(text: str | None) -> str:
    return hashlib.sha256(b" ".join((text or "").encode().split())).hexdigest()


@F.arrow_udf(StringType())
def _collapsed(texts: pa.Array, runs: pa.Array) -> pa.Array:
    """The words of each text without those that repeat an earlier part of a run."""
    out = []
    for text, found in zip(texts.to_pylist(), runs.to_pylist()):
        words = text.encode().split()
        edges = np.zeros(len(words) + 1, np.int64)
        for run in found or ():
            edges[run["start"] + run["period"]] += 1
            edges[run["start"] + run["length"]] -= 1
        repeats = np.cumsum(edges) > 0
        out.append(b" ".join(word for word, repeat in zip(words, repeats.tolist()) if not repeat).decode())
    return pa.array(out, pa.string())


SOLVED = "row long, doc_id long, text string, collapsed_sha256 string, parts array<struct<period: long, start: long, end: long>>"


def find_runs(docs: DataFrame) -> DataFrame:
    """Runs of every document, and its text without their repeats: ``doc_id, runs, collapsed, collapsed_sha256``.

    ``runs`` holds ``start, length, period`` in words, ordered so; of several
    periods the smallest counts.  ``collapsed`` has the words that remain when
    each run keeps its first period only, joined by single spaces; it is null
    where no word repeats so, and the digest is that of all words then.  A null
    text has no words; repeated rows each give a row; no documents give none.
    """

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            done = 0
            for texts in slices(batch["text"]):
                parts = run_parts(*_word_ids(texts))
                plain = texts.to_pylist()
                columns = [
                    pa.array(np.arange(row, row + len(texts))),
                    batch["doc_id"].slice(done, len(texts)),
                    pa.array([text if i in parts else None for i, text in enumerate(plain)], pa.string()),
                    pa.array([None if i in parts else _digest(text) for i, text in enumerate(plain)], pa.string()),
                    pa.array([[{"period": p, "start": s, "end": e} for p, s, e in sorted(parts.get(i, ()))] for i in range(len(plain))],
                             pa.list_(pa.struct([("period", pa.int64()), ("start", pa.int64()), ("end", pa.int64())]))),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "text", "collapsed_sha256", "parts"])
                row += len(texts)
                done += len(texts)

    spark = docs.sparkSession
    path = f"{work_dir(spark, 'repeats')}/parts"
    # Written, as the numbers of rows must stay; texts only of documents that may hold runs.
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(solve, SOLVED).write.option("compression", "zstd").parquet(path)
    solved = spark.read.schema(SOLVED).parquet(path)

    runs = (solved.select("row", F.explode("parts").alias("part")).select("row", "part.*")
            .withColumn("reach", F.expr("max(end) OVER (PARTITION BY row, period ORDER BY start, end"
                                        " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"))
            .withColumn("run", F.expr("sum(if(start <= reach - period, 0, 1)) OVER (PARTITION BY row, period ORDER BY start, end"
                                      " ROWS UNBOUNDED PRECEDING)"))
            .groupBy("row", "period", "run").agg(F.min("start").alias("start"), (F.max("end") - F.min("start")).alias("length"))
            .filter(F.col("length") >= F.greatest(F.lit(LEAST), TIMES * F.col("period")))
            .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "length", "period"))).alias("runs")))
    none = F.expr("cast(array() AS array<struct<start: long, length: long, period: long>>)")
    repeating = (solved.filter("text IS NOT NULL").drop("parts", "collapsed_sha256").join(runs, "row", "left")
                 .select("doc_id", F.coalesce("runs", none).alias("runs"), _collapsed("text", "runs").alias("words"))
                 .select("doc_id", "runs", F.when(F.size("runs") > 0, F.col("words")).alias("collapsed"),
                         F.sha2("words", 256).alias("collapsed_sha256")))
    plain = solved.filter("text IS NULL").select("doc_id", none.alias("runs"), F.lit(None).cast("string").alias("collapsed"), "collapsed_sha256")
    return plain.union(repeating)


def run_digests(docs: DataFrame) -> DataFrame:
    """The longest run of every document, with digests of all its runs and of the text without repeats.

    Of runs with the same length, the first counts.  Documents without runs have
    nulls for it.
    """
    longest = "array_max(transform(runs, r -> struct(r.length, -r.start AS start, -r.period AS period)))"
    return find_runs(docs).withColumn("longest", F.expr(longest)).selectExpr(
        "doc_id", "cast(size(runs) AS long) AS n_runs",
        "-longest.start AS start", "longest.length AS length", "-longest.period AS period",
        "1000 * longest.length div -longest.period AS exponent_milli",
        "sha2(array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), ''), 256) AS runs_sha256",
        "collapsed_sha256")
