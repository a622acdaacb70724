"""Views of text columns as flat byte arrays, for vectorised work inside Arrow functions.

An Arrow string array already holds all its texts in one UTF-8 buffer.  The
helpers here slice such arrays so that the working memory of a step follows a
byte budget instead of the row count, find words in the buffer, and hash them,
all without a Python loop over rows or words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Texts handled at once inside a task; one longer text is still handled whole.
SLICE_BYTES = 1 << 20
# Texts sent to a Python worker at once.
TRANSFER_BYTES = 8 << 20


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table of a table folder."""
    bound_transfers(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


def bound_transfers(spark: SparkSession) -> None:
    """Let Arrow batches follow a byte budget, as ten thousand texts can take any amount of memory."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(TRANSFER_BYTES))


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(data, bounds)``: the UTF-8 bytes of all texts and where each begins; nulls are empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    bounds = np.frombuffer(texts.buffers()[1], width)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8)[bounds[0]:bounds[-1]] if buffer else np.zeros(0, np.uint8)
    return data, bounds - bounds[0]


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive pieces of ``texts`` of about ``limit`` bytes each, a row at least."""
    bounds = flat(texts)[1]
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(bounds, bounds[row] + limit, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield texts.slice(row, end - row)
        row = end


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit over the output."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """``data`` with A-Z turned into a-z; other bytes stay."""
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


@dataclass
class Words:
    """Words (runs of anything but ASCII white space) of several texts, in order."""

    start: np.ndarray  # byte position of each word in the flat buffer
    end: np.ndarray
    first: np.ndarray  # number of the first word of each text; one more entry than texts

    @classmethod
    def find(cls, data: np.ndarray, bounds: np.ndarray) -> Words:
        inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
        before = np.zeros(len(data), bool)
        before[1:] = inside[:-1]
        edges = bounds[:-1][bounds[:-1] < len(data)]
        before[edges] = False
        start = np.flatnonzero(inside & ~before)
        after = np.zeros(len(data), bool)
        after[:-1] = inside[1:]
        after[bounds[1:][bounds[1:] > 0] - 1] = False
        end = np.flatnonzero(inside & ~after) + 1
        return cls(start, end, np.searchsorted(start, bounds))

    def hashes(self, data: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each word's bytes.

        A polynomial in an odd base over a random 64-bit value per byte, modulo
        2**64.  Words are short, so powers are taken from the word's own start.
        """
        if not len(self.start):
            return np.zeros(0, np.uint64)
        length = self.end - self.start
        powers = np.cumprod(np.full(int(length.max()), _BASE, np.uint64))
        spread = np.repeat(self.start - np.concatenate(([0], np.cumsum(length)[:-1])), length)
        position = np.arange(len(spread)) + spread
        within = position - np.repeat(self.start, length)
        terms = _BYTE_VALUES[data[position]] * powers[within]
        sums = np.add.reduceat(terms, np.concatenate(([0], np.cumsum(length)[:-1])))
        return mix(sums + length.astype(np.uint64))


_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
