"""Fingerprints of documents that add up over their paragraphs.

Each paragraph is hashed to a wide vector, and a document's fingerprint is the
sum of its paragraphs' vectors, lane by lane, modulo a power of two.  So the
order of paragraphs doesn't matter, and a paragraph is inserted or deleted by
adding or subtracting its vector, without the rest of the text.

The vector has two parts.  The *exact* lanes (modulo 2**64) come from a
cryptographic hash of the paragraph: equal fingerprints mean equal paragraphs.
The *near* lanes (modulo 2**32) add 1 or -1 for each run of three words, so that
the angle between two fingerprints tells how many runs their documents share.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortfall.llm.texts import Words, flat, mix, slices

EXACT_LANES = 8
NEAR_LANES = 128
RUN = 3  # words


def fingerprint_vectors(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(exact, near)``: the lanes of each text, a row per text; nulls are empty texts.

    Paragraphs are lines that hold a word; blank lines add nothing.
    """
    exact = np.zeros((len(texts), EXACT_LANES), np.uint64)
    for row, text in enumerate(texts.to_pylist()):
        lines = [line for line in (text or "").encode().split(b"\n") if line and not line.isspace()]
        if lines:
            digests = b"".join(hashlib.blake2b(line, digest_size=8 * EXACT_LANES).digest() for line in lines)
            exact[row] = np.frombuffer(digests, "<u8").reshape(-1, EXACT_LANES).sum(axis=0)

    data, bounds = flat(texts)
    words = Words.find(data, bounds)
    near = np.zeros(len(texts) * NEAR_LANES, np.int64)
    count = len(words.start)
    if count:
        hashes = words.hashes(data)
        line = np.searchsorted(np.flatnonzero(data == 10), words.start)
        text = np.repeat(np.arange(len(texts)), np.diff(words.first))
        paragraph = line + text  # new for each line, and for each text
        # A run starts at every word and ends with its paragraph, so that short paragraphs have runs too.
        runs = hashes
        for step in range(1, RUN):
            follows = np.zeros(count, np.uint64)
            same = paragraph[step:] == paragraph[:-step]
            follows[:-step][same] = hashes[step:][same]
            runs = mix(runs + follows)
        lane = text * NEAR_LANES + (runs % np.uint64(NEAR_LANES)).astype(np.int64)
        sign = np.where(runs >> np.uint64(63), 1, -1)
        near += np.bincount(lane, sign, len(near)).astype(np.int64)
    return exact, near.astype(np.uint32).reshape(-1, NEAR_LANES)


def add(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of documents that hold the paragraphs of both."""
    return a[0] + b[0], a[1] + b[1]


def subtract(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of ``a`` without the paragraphs of ``b``."""
    return a[0] - b[0], a[1] - b[1]


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Row by row, 1 for equal fingerprints, else the cosine of the near lanes, at least 0."""
    x, y = a[1].view(np.int32).astype(np.float64), b[1].view(np.int32).astype(np.float64)
    size = np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
    cosine = (x * y).sum(axis=1) / np.where(size > 0, size, 1)
    return np.where((a[0] == b[0]).all(axis=1), 1.0, np.clip(cosine, 0.0, 1.0))


def as_text(vectors: tuple[np.ndarray, np.ndarray]) -> list[str]:
    """Each fingerprint in base64, exact lanes first, little-endian."""
    return [base64.b64encode(e.tobytes() + n.tobytes()).decode() for e, n in zip(*vectors)]


def with_next(docs: DataFrame) -> DataFrame:
    """Rows ``part, doc_id, text, guest`` laid out so that each document is followed by the next one.

    Documents are cut into parts of consecutive ids; each part is one sorted
    run.  The first document of a part also follows the part before it, as its
    ``guest``, and the very first one follows the last part.  Only ids are
    looked at to find the cuts, and texts are shuffled once.
    """
    spark = docs.sparkSession
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / parts for i in range(1, parts)]
    ends = docs.agg(F.min("doc_id").alias("first"), F.percentile_approx("doc_id", shares, 100 * parts).alias("cuts")).first()
    first = ends["first"]
    cuts = np.array(sorted({c for c in ends["cuts"] or [] if c != first}), np.int64)

    @F.arrow_udf("array<struct<part: int, guest: boolean>>")
    def places(ids: pa.Array) -> pa.Array:
        known = ids.fill_null(np.iinfo(np.int64).min).to_numpy()
        own = np.searchsorted(cuts, known, side="right")
        found = []
        for doc_id, part in zip(known.tolist(), own.tolist()):
            found.append([{"part": part, "guest": False}])
            if doc_id == first:
                found[-1].append({"part": len(cuts), "guest": True})
            elif part and cuts[part - 1] == doc_id:
                found[-1].append({"part": part - 1, "guest": True})
        return pa.array(found, pa.list_(pa.struct([("part", pa.int32()), ("guest", pa.bool_())])))

    return (docs.select("doc_id", "text", F.explode(places("doc_id")).alias("place"))
            .select("place.*", "doc_id", "text")
            .repartition("part")
            .sortWithinPartitions("part", "guest", "doc_id", "text"))


RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document with its edited text and the next document, in sorted order."""
    held = None  # the last document so far, which waits for the next one
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table.set_column(3, "text", table["text"].cast(pa.large_string()))
        if held is not None:
            table = pa.concat_tables([held, table])
        table = table.combine_chunks()
        held = table.slice(len(table) - 1)
        row = 0
        for piece in slices(table["text"].chunk(0).slice(0, len(table) - 1)) if len(table) > 1 else ():
            yield from _compare_pairs(table.slice(row, len(piece) + 1))
            row += len(piece)


def _compare_pairs(table: pa.Table) -> Iterator[pa.RecordBatch]:
    part, guest = table["part"].to_numpy(), table["guest"].to_numpy()
    rows = np.flatnonzero((part[1:] == part[:-1]) & ~guest[:-1])
    if not len(rows):
        return
    texts = [text or "" for text in table["text"].to_pylist()]
    edited = []
    for row in rows:
        text, cut = texts[row], len(texts[row]) // 4
        edited.append(text[:len(text) - cut] + texts[row + 1][:cut])
    every = fingerprint_vectors(table["text"].combine_chunks() if len(table) else pa.array([], pa.large_string()))
    own, following = ((every[0][r], every[1][r]) for r in (rows, rows + 1))
    changed = fingerprint_vectors(pa.array(edited, pa.large_string()))
    yield pa.RecordBatch.from_arrays([
        table["doc_id"].combine_chunks().take(pa.array(rows)),
        pa.array([len(texts[row]) for row in rows], pa.int64()),
        pa.array([hashlib.sha256(text.encode()).hexdigest() for text in edited]),
        pa.array(as_text(own)), pa.array(as_text(changed)),
        pa.array(likeness(own, changed)), pa.array(likeness(own, following)),
    ], [field.split()[0] for field in RESULT.split(", ")])


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and a copy whose last quarter is taken from the next document.

    Shows what fingerprints tell apart: ``near_edited`` is the likeness to the
    edited copy, ``near_next`` that to the next document by ascending
    ``doc_id``.  Null texts are empty; rows that share an id are ordered by
    text; a single document is its own next.  Without documents there are no rows.
    """
    return with_next(docs).select("part", "guest", "doc_id", "text").mapInArrow(_compare, RESULT)
