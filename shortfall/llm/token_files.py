"""Token ids of a corpus in compact binary files, in ascending document order.

The corpus is one long run of ids, each document closed by an end id.  It is
stored as a table of *segments*: some whole documents each, with their ids and
sizes, the number of ids before them in their shard, and a payload in *patched frame of reference* blocks.  A block takes
away its smallest id and packs the rest with the number of bits that most of
its ids need; the few larger ones are patched in from a list of exceptions.

Payload, little-endian: number of ids (u32); for each block of 128 ids where its
data starts (u32), its smallest id (u32), its bits per id (u8) and the number of
its exceptions (u8); the packed blocks; the positions of all exceptions within
their blocks (u8); what their upper bits add (u32).  Any block can thus be
decoded on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shortfall.llm.texts import slices
from shortfall.llm.tokens import BATCH_BYTES, encoder

BLOCK = 128  # ids
COVERED = 0.9  # share of a block's ids that its packed width holds
SEGMENT_IDS = 1 << 16  # a segment ends with the document that reaches this size

SEGMENTS = "shard int, start long, doc_ids array<long>, sizes array<long>, payload binary"


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.ceil(np.log2(values.astype(np.float64) + 1)).astype(np.uint8)


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of BLOCK values below 2**width as rows of 16 * width bytes."""
    words = np.zeros((len(values), 2 * width + 1), np.uint64)
    columns = np.ascontiguousarray(values.T.astype(np.uint64))
    for i in range(BLOCK):
        word, shift = divmod(i * width, 64)
        words[:, word] |= columns[i] << np.uint64(shift)
        if shift + width > 64:
            words[:, word + 1] |= columns[i] >> np.uint64(64 - shift)
    return words[:, :2 * width].astype("<u8").view(np.uint8).reshape(len(values), 16 * width)


def _unpack(packed: np.ndarray, width: int) -> np.ndarray:
    words = np.zeros((2 * width + 1, len(packed)), np.uint64)
    words[:2 * width] = np.ascontiguousarray(packed).view("<u8").T
    values = np.empty((BLOCK, len(packed)), np.uint32)
    mask = np.uint64((1 << width) - 1)
    for i in range(BLOCK):
        word, shift = divmod(i * width, 64)
        value = words[word] >> np.uint64(shift)
        if shift + width > 64:
            value |= words[word + 1] << np.uint64(64 - shift)
        values[i] = value & mask
    return values.T


def pack_ids(ids: np.ndarray) -> bytes:
    """The payload of a run of 32-bit ids."""
    count = len(ids)
    padded = np.concatenate([ids, np.full(-count % BLOCK, ids[-1] if count else 0, ids.dtype)]).astype(np.uint32)
    blocks = padded.reshape(-1, BLOCK)
    smallest = blocks.min(axis=1)
    above = blocks - smallest[:, None]
    ranked = np.partition(above, int(BLOCK * COVERED), axis=1)[:, int(BLOCK * COVERED)] if len(blocks) else smallest
    width = np.maximum(_bit_lengths(ranked), 1)
    upper = above >> width[:, None].astype(np.uint32)
    row, position = np.nonzero(upper)
    start = np.concatenate(([0], np.cumsum(16 * width.astype(np.int64))))
    data = np.zeros(start[-1], np.uint8)
    for bits in np.unique(width):
        chosen = np.flatnonzero(width == bits)
        low = above[chosen] & np.uint32((1 << int(bits)) - 1)
        data[start[chosen][:, None] + np.arange(16 * int(bits))] = _pack(low, int(bits))
    return b"".join([
        np.uint32(count).astype("<u4").tobytes(), start[:-1].astype("<u4").tobytes(), smallest.astype("<u4").tobytes(),
        width.tobytes(), np.bincount(row, minlength=len(blocks)).astype(np.uint8).tobytes(), data.tobytes(),
        position.astype(np.uint8).tobytes(), upper[row, position].astype("<u4").tobytes(),
    ])


def unpack_ids(payload: bytes) -> np.ndarray:
    """The ids of a payload."""
    count = int(np.frombuffer(payload, "<u4", 1)[0])
    n = -(-count // BLOCK)
    start = np.frombuffer(payload, "<u4", n, 4).astype(np.int64)
    smallest = np.frombuffer(payload, "<u4", n, 4 + 4 * n)
    width = np.frombuffer(payload, np.uint8, n, 4 + 8 * n)
    exceptions = np.frombuffer(payload, np.uint8, n, 4 + 9 * n)
    size = 16 * int(width.sum(dtype=np.int64))
    data = np.frombuffer(payload, np.uint8, size, 4 + 10 * n)
    blocks = np.empty((n, BLOCK), np.uint32)
    for bits in np.unique(width):
        chosen = np.flatnonzero(width == bits)
        blocks[chosen] = _unpack(data[start[chosen][:, None] + np.arange(16 * int(bits))], int(bits))
    patched = int(exceptions.sum(dtype=np.int64))
    position = np.frombuffer(payload, np.uint8, patched, 4 + 10 * n + size)
    upper = np.frombuffer(payload, "<u4", patched, 4 + 10 * n + size + patched)
    row = np.repeat(np.arange(n), exceptions)
    blocks[row, position] |= upper << width[row].astype(np.uint32)
    return (blocks + smallest[:, None]).reshape(-1)[:count]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode whole texts and write them to a new folder ``path`` as segments.

    A *shard* is a range of ``doc_id``; shards, the segments of a shard and the
    documents of a segment are in ascending order.  A null text is empty, so
    only the end id stands for it; rows that share an id are ordered by text,
    null ids come first.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for batch in batches:
            row = 0
            for part in slices(batch["text"], BATCH_BYTES):
                ids, bounds = encoder(tokenizer).encode(part)
                sizes = np.diff(bounds) + 1
                closed = np.insert(ids, bounds[1:], end_id)
                ends = np.cumsum(sizes)
                doc = 0
                while doc < len(part):
                    begin = ends[doc] - sizes[doc]
                    last = min(int(np.searchsorted(ends, begin + SEGMENT_IDS)), len(part) - 1)
                    yield pa.RecordBatch.from_arrays([
                        batch["shard"].slice(0, 1), pa.array([start], pa.int64()),
                        pa.array([batch["doc_id"].slice(row + doc, last + 1 - doc).to_pylist()], pa.list_(pa.int64())),
                        pa.array([sizes[doc:last + 1]], pa.list_(pa.int64())),
                        pa.array([pack_ids(closed[begin:ends[last]])], pa.binary()),
                    ], ["shard", "start", "doc_ids", "sizes", "payload"])
                    start += int(ends[last] - begin)
                    doc = last + 1
                row += len(part)

    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (docs.select("doc_id", "text").repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id", "text")
     .select(F.spark_partition_id().alias("shard"), "doc_id", "text")
     .mapInArrow(segments, SEGMENTS).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of token files: ``doc_id, start, ids``, with ``ids`` as little-endian 32-bit integers.

    ``start`` counts the ids of all documents before it.
    """

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                data = memoryview(unpack_ids(row["payload"]).astype("<u4").tobytes())
                ends = np.cumsum(row["sizes"])
                starts = ends - row["sizes"]
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + starts, pa.int64()),
                    pa.array([bytes(data[4 * a:4 * b]) for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()),
                ], ["doc_id", "start", "ids"])

    files = spark.read.parquet(path)
    size = F.aggregate("sizes", F.lit(0).cast("long"), lambda total, x: total + x)
    # One row per shard, of which there are as many as the partitions that wrote them.
    shards = files.groupBy("shard").agg(F.sum(size).alias("size")).select(
        "shard", (F.sum("size").over(Window.orderBy("shard")) - F.col("size")).alias("before"))
    return (files.join(F.broadcast(shards), "shard")
            .select("doc_ids", "sizes", "payload", (F.col("before") + F.col("start")).alias("start"))
            .mapInArrow(decoded, "doc_id long, start long, ids binary"))
