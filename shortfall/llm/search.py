"""Ranked search for words over an index of bit-sliced Bloom signatures.

The index holds documents in *blocks*.  A block's signature is a matrix of bits
with a column per document: a term sets a few rows in its document's column, so
one row, a *slice*, tells for many documents at once who may hold the term.
Terms that come twice, four times or eight times set rows for that as well.

A search adds up the weights of an item's terms over the slices.  Signatures
overestimate, never underestimate, so the sum bounds a document's score from
above, and documents whose bound is below the best scores so far are excluded.
All others are scored exactly, from the term counts that lie beside the
signature.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortfall.llm.texts import Words, flat, lower_ascii, mix, slices

BLOCK_BYTES = 4 << 20  # of text, cut further by the number of terms
ROWS = 5  # that a term sets
BITS = 10  # of signature for each term of a document; about one in a hundred absent terms seems present
LEVELS = np.array([1, 2, 4, 8])  # occurrences that a signature tells apart
NO_ID = int(np.iinfo(np.int64).min)  # stands for a null id in the index
ITEMS = 512  # searched at once; their terms and weights are sent to all tasks

INDEX = ("doc_ids binary, lengths binary, signature binary, terms binary, holders binary, "
         "posting_ends binary, posting_terms binary, posting_counts binary")
FOUND = "item int, doc_id long, score long"


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, first)``: a 64-bit hash of each term of the texts in order, and where each text's terms begin.

    Terms are runs of ASCII letters and digits and of anything beyond ASCII; A-Z are lowered.
    """
    data, bounds = flat(texts)
    data = lower_ascii(data)
    letter = (data >= 97) & (data <= 122) | (data >= 48) & (data <= 57) | (data >= 128)
    data = np.where(letter, data, 32).astype(np.uint8)
    words = Words.find(data, bounds)
    return words.hashes(data), words.first


def _slots(terms: np.ndarray, level: int, rows: int) -> np.ndarray:
    """The signature rows that each term sets for a level: a line per term."""
    first = mix(terms + np.uint64(level))
    step = mix(first) | np.uint64(1)
    return ((first[:, None] + np.arange(ROWS, dtype=np.uint64) * step[:, None]) % np.uint64(rows)).astype(np.int64)


def _block(doc_ids: np.ndarray, lengths: np.ndarray, owner: np.ndarray, hashes: np.ndarray) -> dict[str, bytes]:
    """One row of the index; ``owner`` is the document of each term."""
    terms, term = np.unique(hashes, return_inverse=True)
    postings, counts = np.unique(owner * max(len(terms), 1) + term, return_counts=True)
    holder, term = np.divmod(postings, max(len(terms), 1))
    keys = sum(np.bincount(holder[counts >= level], minlength=len(doc_ids)) for level in LEVELS)
    rows = BITS * int(keys.max()) if len(postings) else 0
    bits = np.zeros((rows, len(doc_ids)), bool)
    for level in LEVELS.tolist():
        strong = counts >= level
        if strong.any():
            bits[_slots(terms, level, rows)[term[strong]], holder[strong][:, None]] = True
    return {
        "doc_ids": doc_ids.astype("<i8").tobytes(),
        "lengths": lengths.astype("<i8").tobytes(),
        "signature": np.packbits(bits, axis=1).tobytes(),
        "terms": terms.astype("<u8").tobytes(),
        "holders": np.bincount(term, minlength=len(terms)).astype("<u4").tobytes(),
        "posting_ends": np.searchsorted(holder, np.arange(len(doc_ids)), side="right").astype("<u4").tobytes(),
        "posting_terms": term.astype("<u4").tobytes(),
        "posting_counts": counts.astype("<u4").tobytes(),
    }


def write_index(docs: DataFrame, path: str) -> None:
    """Index every document (``doc_id, text``) by the terms of its whole text, in the files at ``path``.

    Null and empty texts have no terms.  Blocks hold documents with about as
    many terms each, so that short ones don't get the signature of long ones.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for texts in slices(batch["text"], BLOCK_BYTES):
                doc_ids = batch["doc_id"].slice(row, len(texts)).fill_null(NO_ID).to_numpy()
                row += len(texts)
                hashes, first = term_hashes(texts)
                lengths = np.diff(first)
                size = np.ceil(np.log2(lengths + 1)).astype(np.int64)
                owner = np.repeat(np.arange(len(texts)), lengths)
                blocks = []
                for members in (np.flatnonzero(size == s) for s in np.unique(size)):
                    place = np.full(len(texts), -1)
                    place[members] = np.arange(len(members))
                    mine = place[owner] >= 0
                    blocks.append(_block(doc_ids[members], lengths[members], place[owner[mine]], hashes[mine]))
                yield pa.RecordBatch.from_pylist(blocks, pa.schema([(c.split()[0], pa.binary()) for c in INDEX.split(", ")]))

    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(index, INDEX).write.option("compression", "zstd").parquet(path)


def _factor(counts: np.ndarray, damping: np.ndarray) -> np.ndarray:
    """What ``counts`` occurrences are worth, in millionths of a term's weight."""
    return 1_000_000_000 * counts // (1000 * counts + 8 * damping)


class _Search:
    """Searches blocks for a set of items and keeps the best ``k`` documents of each."""

    def __init__(self, terms: np.ndarray, weights: np.ndarray, items: list[np.ndarray], total: tuple[int, int], k: int):
        self.terms, self.weights, self.items, self.k = terms, weights, items, k  # items: places in ``terms``
        self.docs, self.length = total
        self.best = [np.zeros((0, 2), np.int64) for _ in items]  # score, doc_id

    def add(self, block: dict[str, bytes]) -> None:
        doc_ids, lengths = (np.frombuffer(block[name], "<i8") for name in ("doc_ids", "lengths"))
        known = np.frombuffer(block["terms"], "<u8")
        if not len(known):
            return
        damping = 10 + 90 * lengths * self.docs // self.length
        slices_ = np.frombuffer(block["signature"], np.uint8).reshape(-1, (len(doc_ids) + 7) // 8)
        # A level stands for all counts up to the next one; the last for any.
        tops = [_factor(np.int64(level), damping) for level in (LEVELS[1:] - 1).tolist()] + [np.full(len(doc_ids), 1_000_000)]
        gains = np.diff(np.stack(tops), axis=0, prepend=0)
        present = []
        for level in LEVELS.tolist():
            held = np.bitwise_and.reduce(slices_[_slots(self.terms, level, len(slices_))], axis=1)
            present.append(np.unpackbits(held, axis=1, count=len(doc_ids)))
        place = np.minimum(np.searchsorted(known, self.terms), len(known) - 1)
        place = np.where(known[place] == self.terms, place, -1)
        ends = np.frombuffer(block["posting_ends"], "<u4").astype(np.int64)
        holder = np.repeat(np.arange(len(doc_ids)), np.diff(ends, prepend=0))
        postings = holder * len(known) + np.frombuffer(block["posting_terms"], "<u4")
        counts = np.frombuffer(block["posting_counts"], "<u4").astype(np.int64)

        for number, item in enumerate(self.items):
            weights = self.weights[item]
            bound = sum(gain * (weights.astype(float) @ bits[item]).astype(np.int64) for gain, bits in zip(gains, present))
            # The most promising first: their scores exclude most others.
            order = np.argsort(-bound, kind="stable")
            for chosen in (order[:self.k], order[self.k:]):
                best = self.best[number]
                least = int(best[-1, 0]) if len(best) == self.k else 1
                chosen = chosen[bound[chosen] >= least]
                if not len(chosen):
                    break
                held = item[place[item] >= 0]
                wanted = chosen[:, None] * len(known) + place[held]
                at = np.minimum(np.searchsorted(postings, wanted), len(postings) - 1)
                found = np.where(postings[at] == wanted, counts[at], 0)
                scores = (self.weights[held] * _factor(found, damping[chosen][:, None])).sum(axis=1)
                self._keep(number, scores, doc_ids[chosen])

    def _keep(self, number: int, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        rows = np.concatenate([self.best[number], np.stack([scores, doc_ids], axis=1)[scores > 0]])
        self.best[number] = rows[np.lexsort((rows[:, 1], -rows[:, 0]))[:self.k]]

    def results(self) -> pa.RecordBatch:
        rows = np.concatenate([np.zeros((0, 2), np.int64), *self.best])
        item = np.repeat(np.arange(len(self.items)), [len(b) for b in self.best])
        return pa.RecordBatch.from_arrays(
            [pa.array(item, pa.int32()), pa.array(rows[:, 1]), pa.array(rows[:, 0])], [c.split()[0] for c in FOUND.split(", ")])


def _holders(index: DataFrame, terms: np.ndarray) -> np.ndarray:
    """How many documents hold each of ``terms``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), np.int64)
        for batch in batches:
            for known, holders in zip(batch["terms"].to_pylist(), batch["holders"].to_pylist()):
                known, holders = np.frombuffer(known, "<u8"), np.frombuffer(holders, "<u4")
                if len(known):
                    place = np.minimum(np.searchsorted(known, terms), len(known) - 1)
                    total += np.where(known[place] == terms, holders[place], 0)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["term", "docs"])

    found = index.select("terms", "holders").mapInArrow(count, "term long, docs long").groupBy("term").agg(F.sum("docs").alias("docs"))
    total = np.zeros(len(terms), np.int64)
    for row in found.collect():  # a row per term of the items at most
        total[row["term"]] = row["docs"]
    return total


def search_index(spark: SparkSession, path: str, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents of the index for each item: ``item_id, rank, doc_id, score``.

    A document's score adds up, over the item's distinct terms, the term's
    rarity times a factor that grows with its occurrences and shrinks with the
    document's length; whole numbers throughout, so results don't depend on the
    order of adding.  Ranks run from 1; equal scores are ranked by ``doc_id``.
    Only scores above 0 count, so items without terms, like null texts, and an
    empty index give no rows.  Rows of ``items`` that share an id are one item.

    Items are searched in sets of ``ITEMS``; each set reads the index once.
    """
    index = spark.read.schema(INDEX).parquet(path)

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = [np.frombuffer(x, "<i8") for x in batch["lengths"].to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array([int((x > 0).sum()) for x in lengths], pa.int64()),
                                              pa.array([int(x.sum()) for x in lengths], pa.int64())], ["docs", "length"])

    total = tuple(index.select("lengths").mapInArrow(totals, "docs long, length long")
                  .agg(F.coalesce(F.sum("docs"), F.lit(0)), F.coalesce(F.sum("length"), F.lit(0))).first())
    merged = items.groupBy("item_id").agg(F.array_join(F.sort_array(F.collect_list("text")), "\n").alias("text"))
    rows = merged.toLocalIterator()
    id_type = merged.schema["item_id"].dataType.simpleString()
    answers = spark.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")
    while some := list(islice(rows, ITEMS)):
        hashes, first = term_hashes(pa.array([row["text"] for row in some], pa.large_string()))
        terms = np.unique(hashes)
        if not len(terms) or not total[0]:
            continue
        weights = np.array([math.floor(1000 * math.log((2 * total[0] + 2) / (2 * n + 1))) for n in _holders(index, terms).tolist()], np.int64)
        places = [np.unique(np.searchsorted(terms, hashes[a:b])) for a, b in zip(first[:-1], first[1:])]
        names = spark.createDataFrame([(i, row["item_id"]) for i, row in enumerate(some)], f"item int, item_id {id_type}")
        answers = answers.union(_best(index, terms, weights, places, total, k).join(F.broadcast(names), "item")
                                .selectExpr("item_id", "rank", f"nullif(doc_id, {NO_ID}) AS doc_id", "score"))
    return answers


def _best(index: DataFrame, terms: np.ndarray, weights: np.ndarray, places: list[np.ndarray], total: tuple[int, int], k: int) -> DataFrame:
    """``item, doc_id, score, rank`` of the best documents for a set of items; each task sends ``k`` for an item at most."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = _Search(terms, weights, places, total, k)
        for batch in batches:
            for row in range(len(batch)):
                found.add({name: batch[name][row].as_py() for name in batch.schema.names})
        yield found.results()

    return (index.drop("holders").mapInArrow(search, FOUND)
            .selectExpr("*", "row_number() OVER (PARTITION BY item ORDER BY score DESC, doc_id) AS rank").filter(F.col("rank") <= k))
