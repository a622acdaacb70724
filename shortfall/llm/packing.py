"""Packing documents of any length into training sequences of one size.

What a document holds beyond full sequences is a *rest*.  How rests are best put
together is a cutting-stock problem over their lengths: which patterns of
lengths, each filling a sequence, use all rests with the fewest sequences?  Its
linear program is solved by column generation: patterns are priced by a knapsack
over the current dual values, and only patterns that help enter the program.

The program sees only a histogram of lengths, so it is as small for a large
corpus as for a small one.  Its patterns, rounded down to whole sequences, are
then filled in every part of the corpus from the documents there, ranked by
length.  Rests that no pattern takes are joined end to end and cut where a
sequence is full.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortfall.llm.texts import slices
from shortfall.llm.tokens import BATCH_BYTES, encoder
from shortfall.session import work_dir

CLASSES = 128  # of rest lengths; a pattern wastes less than one class width per document
LEAST_FILL = 0.98  # of a sequence, for a pattern to be used
POOL_ROWS = 8192  # rests that a task ranks at once
ROUNDS = 5000  # of column generation; stopping early keeps a valid, slightly worse plan


@dataclass(frozen=True)
class Patterns:
    """Patterns of length classes, with the share of all rests' sequences that each makes up."""

    counts: np.ndarray  # a row per pattern: documents of each class, from class 1 on
    per_rest: np.ndarray  # sequences per rest of the corpus


def _price(values: np.ndarray, sizes: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The most valuable pattern that fits ``room``, by dynamic programming over the room used."""
    best, choice = np.zeros(room + 1), np.full(room + 1, -1)
    for used in range(1, room + 1):
        fits = int(np.searchsorted(sizes, used, side="right"))
        best[used] = best[used - 1]
        if fits:
            gains = best[used - sizes[:fits]] + values[:fits]
            k = int(gains.argmax())
            if gains[k] > best[used] + 1e-12:
                best[used], choice[used] = gains[k], k
    pattern, used = np.zeros(len(sizes)), room
    while used > 0:
        if choice[used] < 0:
            used -= 1
        else:
            pattern[choice[used]] += 1
            used -= sizes[choice[used]]
    return float(best[room]), pattern


def plan_patterns(histogram: dict[int, int], room: int = CLASSES) -> Patterns:
    """Patterns that hold ``histogram`` (documents by length class) in the fewest sequences.

    The revised simplex method starts from patterns of one class each.  A round
    prices a new pattern, and puts it in place of the one that runs out first.
    """
    sizes = np.array(sorted(size for size, n in histogram.items() if n > 0), np.int64)
    if not len(sizes):
        return Patterns(np.zeros((0, room), np.int64), np.zeros(0))
    needed = np.array([histogram[size] for size in sizes.tolist()], float)
    basis = np.diag((room // sizes).astype(float))
    inverse = np.diag(1 / np.diag(basis))
    used = inverse @ needed
    for _ in range(ROUNDS):
        value, pattern = _price(inverse.sum(axis=0), sizes, room)
        if value <= 1 + 1e-7:
            break
        column = inverse @ pattern
        limits = np.where(column > 1e-9, used / np.where(column > 1e-9, column, 1), np.inf)
        out = int(limits.argmin())
        step = limits[out]
        used = np.maximum(used - step * column, 0)
        used[out] = step
        basis[:, out] = pattern
        row = inverse[out] / column[out]
        inverse = inverse - np.outer(column, row)
        inverse[out] = row
    full = (sizes @ basis >= LEAST_FILL * room) & (used > 0)
    counts = np.zeros((int(full.sum()), room), np.int64)
    counts[:, sizes - 1] = basis.T[full].round().astype(np.int64)
    order = np.argsort(-used[full], kind="stable")
    return Patterns(counts[order], used[full][order] / needed.sum())


def fill_patterns(classes: np.ndarray, patterns: Patterns) -> tuple[list[list[int]], list[int]]:
    """Sequences of row numbers that fill the patterns, and the rows that are left over.

    Rows must come ranked by length.  Each pattern first makes the whole
    sequences that are its share, then as many more as the rows allow.
    """
    stock = {size: np.flatnonzero(classes == size).tolist() for size in np.unique(classes).tolist()}
    sequences: list[list[int]] = []
    needs = [[(int(k) + 1, int(row[k])) for k in np.flatnonzero(row)] for row in patterns.counts]
    for most in ((patterns.per_rest * len(classes)).astype(np.int64).tolist(), [len(classes)] * len(needs)):
        for need, times in zip(needs, most):
            times = min([times, *(len(stock.get(size, ())) // n for size, n in need)])
            for _ in range(times):
                sequences.append([stock[size].pop() for size, n in need for _ in range(n)])
    return sequences, sorted(row for rows in stock.values() for row in rows)


PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, size: int = 2048) -> DataFrame:
    """Every document, encoded and closed by ``end_id``, in sequences of at most ``size`` ids.

    Returns the pieces: ``length`` ids of a document from ``start`` on, which lie
    at ``offset`` in their sequence; ``ids`` holds them as little-endian 32-bit
    integers.  Offsets have no gaps, and only the end of a sequence is padding.
    A null text is empty, so it is one end id; repeated rows are packed each on
    their own; no documents give no pieces.
    """
    spark = docs.sparkSession
    width = size // CLASSES

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for part in slices(batch["text"], BATCH_BYTES):
                ids, bounds = encoder(tokenizer).encode(part)
                closed = np.insert(ids, bounds[1:], end_id).astype("<u4")
                ends = (4 * (bounds + np.arange(len(bounds)))).astype(np.int64)
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].slice(row, len(part)),
                    pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(part), [None, pa.py_buffer(ends), pa.py_buffer(closed)])
                    .cast(pa.binary()),
                ], ["doc_id", "ids"])
                row += len(part)

    path = f"{work_dir(spark, 'packing')}/encoded"
    # Encoded once; both the histogram and the packing read these files.
    docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary").write.option("compression", "zstd").parquet(path)
    encoded = spark.read.parquet(path)
    rest = F.expr(f"octet_length(ids) div 4 % {size}")
    histogram = encoded.groupBy(F.ceil(rest / width).cast("int").alias("class")).count().collect()  # CLASSES rows at most
    patterns = plan_patterns({r["class"]: r["count"] for r in histogram if r["class"]})

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33  # sequences of a task count on from here
        tail = _Tail(size)
        for batch in batches:
            for begin in range(0, len(batch), POOL_ROWS):
                rows = batch.slice(begin, POOL_ROWS)
                doc_ids, ids = rows["doc_id"].to_pylist(), rows["ids"].to_pylist()
                lengths = np.array([len(x) // 4 for x in ids], np.int64)
                out = _Pieces(doc_ids, ids, lengths)
                for row in np.flatnonzero(lengths >= size).tolist():
                    for start in range(0, int(lengths[row]) - size + 1, size):
                        out.add(row, start, size, number, 0)
                        number += 1
                rests = lengths % size
                ranked = np.argsort(rests, kind="stable")
                ranked = ranked[rests[ranked] > 0]
                sequences, left = fill_patterns(-(-rests[ranked] // width), patterns)
                for sequence in sequences:
                    offset = 0
                    for row in ranked[sequence].tolist():
                        out.add(row, int(lengths[row] - rests[row]), int(rests[row]), number, offset)
                        offset += int(rests[row])
                    number += 1
                for row in ranked[left].tolist():
                    number = tail.add(out, row, int(lengths[row] - rests[row]), int(rests[row]), number)
                yield out.batch()

    return encoded.mapInArrow(pack, PIECES)


class _Tail:
    """The sequence into which left-over rests are cut; it goes on from batch to batch."""

    def __init__(self, size: int):
        self.size, self.number, self.filled = size, None, 0

    def add(self, out: _Pieces, row: int, start: int, length: int, number: int) -> int:
        """Place a rest; returns the next free sequence number."""
        while length:
            if self.number is None or self.filled == self.size:
                self.number, self.filled, number = number, 0, number + 1
            taken = min(length, self.size - self.filled)
            out.add(row, start, taken, self.number, self.filled)
            self.filled += taken
            start, length = start + taken, length - taken
        return number


class _Pieces:
    """Collects the pieces of a batch of encoded documents."""

    def __init__(self, doc_ids: list[int], ids: list[bytes], lengths: np.ndarray):
        self.doc_ids, self.ids, self.lengths = doc_ids, ids, lengths.tolist()
        self.rows: list[tuple] = []

    def add(self, row: int, start: int, length: int, sequence: int, offset: int) -> None:
        self.rows.append((self.doc_ids[row], start, length, self.lengths[row], sequence, offset,
                          self.ids[row][4 * start:4 * (start + length)]))

    def batch(self) -> pa.RecordBatch:
        names = [field.split()[0] for field in PIECES.split(", ")]
        types = [pa.int64()] * 6 + [pa.binary()]
        columns = zip(*self.rows) if self.rows else [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)
