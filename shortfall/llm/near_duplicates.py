"""Near-duplicate documents by circulant MinHash and exact comparison.

A document is the set of its two-word shingles.  Documents with equal sets are
one from the start.  For the others, a *signature* estimates likeness: shingles
are scattered over a ring by one permutation, and a second permutation, shifted
by one place for each coordinate, ranks them; a coordinate is the smallest rank.
So two permutations stand in for hundreds.  Documents that agree on a whole
*band* of coordinates share a bucket and are compared by their full sets.

A bucket may hold a third of all documents, so its pairs are never listed.  One
member is compared with all others first, which joins a group of copies at once.
Documents whose buckets then still hold several groups - often because they
share a long passage, without being alike - meet once more by their rarest
shingles, of which two documents that are alike always share one.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, LongType, StructField, StructType

from shortfall.llm.components import components
from shortfall.llm.texts import Words, flat, lower_ascii, mix, slices
from shortfall.operators.joins import keyed_join
from shortfall.session import checkpoint_dir

BANDS = 40
BAND_ROWS = 5  # two sets that are 80 % alike miss all 40 bands once in 8 million times
SIMILARITY = 80  # percent of the union
RARE = 32  # documents that may hold a shingle for it to count as rare


def shingle_sets(texts: pa.Array, size: int = 2) -> list[np.ndarray]:
    """The sorted hashes of each text's distinct runs of ``size`` words; A-Z are lowered.

    A text with fewer words is one shingle, one without words has none.
    """
    data, bounds = flat(texts)
    data = lower_ascii(data)
    words = Words.find(data, bounds)
    hashes = words.hashes(data)
    runs = np.zeros(max(len(hashes) - size + 1, 0), np.uint64)
    for step in range(size):
        runs = mix(runs + hashes[step:step + len(runs)])
    sets = []
    for first, last in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if 0 < last - first < size:
            sets.append(reduce(lambda run, word: mix(run + word), hashes[first:last, None], np.zeros(1, np.uint64)))
        else:
            sets.append(np.unique(runs[first:max(last - size + 1, first)]))
    return sets


def signature(shingles: np.ndarray) -> np.ndarray:
    """Circulant MinHash coordinates of a set that isn't empty."""
    ring = (mix(shingles ^ np.uint64(0x5851F42D4C957F2D)) >> np.uint64(32)).astype(np.uint32)
    shifts = np.arange(BANDS * BAND_ROWS, dtype=np.uint32)[:, None]
    least = np.full(BANDS * BAND_ROWS, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(ring), 1024):
        place = ring[start:start + 1024] + shifts
        # A bijection of the ring: the second permutation.
        place ^= place >> np.uint32(16)
        place *= np.uint32(0x7FEB352D)
        place ^= place >> np.uint32(15)
        place *= np.uint32(0x846CA68B)
        place ^= place >> np.uint32(16)
        np.minimum(least, place.min(axis=1), out=least)
    return least


def _band_keys(least: np.ndarray) -> np.ndarray:
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in least.reshape(BANDS, BAND_ROWS).T:
        keys = mix(keys + column)
    return keys.view(np.int64)


@F.arrow_udf(StructType([StructField("n_shingles", LongType()), StructField("set_id", BinaryType()),
                         StructField("bands", ArrayType(LongType()))]))
def set_sketch(texts: pa.Array) -> pa.Array:
    """Size of each text's set, a 128-bit id that equal sets share, and its bucket in each band."""
    sizes, ids, bands = [], [], []
    for part in slices(texts):
        for shingles in shingle_sets(part):
            sizes.append(len(shingles))
            # Two sums over differently mixed members; order doesn't matter, members are distinct.
            sums = [int(mix(shingles ^ np.uint64(key)).sum()) for key in (0x2545F4914F6CDD1D, 0x9E6C63D0876A9A47)]
            ids.append(b"".join(x.to_bytes(8, "little") for x in sums) if len(shingles) else None)
            bands.append(_band_keys(signature(shingles)) if len(shingles) else [])
    return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()),
                                       pa.array(bands, pa.list_(pa.int64()))], ["n_shingles", "set_id", "bands"])


@F.arrow_udf(ArrayType(LongType()))
def shingles_of(texts: pa.Array) -> pa.Array:
    """The set of each text."""
    return pa.array([s.view(np.int64) for part in slices(texts) for s in shingle_sets(part)], pa.list_(pa.int64()))


@F.arrow_udf(BooleanType())
def alike(a: pa.Array, b: pa.Array) -> pa.Array:
    """Whether the full sets of two texts share enough of their union."""
    found = []
    start = 0
    for part in slices(b):
        left = a.slice(start, len(part)).dictionary_encode()  # one text often meets many others
        sets = shingle_sets(left.dictionary)
        for i, other in zip(left.indices.to_pylist(), shingle_sets(part)):
            shared = len(np.intersect1d(sets[i], other, assume_unique=True)) if i is not None else 0
            found.append(100 * shared >= SIMILARITY * (len(other) + (len(sets[i]) if i is not None else 0) - shared) > 0)
        start += len(part)
    return pa.array(found, pa.bool_())


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (``a, b``) whose texts are alike; only the texts that they name are shuffled."""
    pairs = pairs.checkpoint()
    named = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = keyed_join(texts, named, "doc_id")
    return (pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
            .join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
            .filter(alike("text_a", "text_b")).select("a", "b").distinct().checkpoint())


def _undecided(members: DataFrame, groups: DataFrame) -> DataFrame:
    """``id, component`` of documents in buckets (``key, id``) that still hold several groups."""
    grouped = members.join(groups, "id", "left").select("key", "id", F.coalesce("component", "id").alias("component"))
    several = (grouped.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
               .filter("low < high").select("key"))
    return grouped.join(several, "key", "left_semi").select("id", "component").distinct()


def _by_rare_shingles(undecided: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs (``a, b``) of different groups that are enough to compare, for all links between groups.

    Of n shingles, two alike sets differ in a fifth of n at most, so the first
    shingle that they share, in any common order, is among the first n/5 + 1 of
    each.  Rare shingles come first here.  Documents that share a rare one are
    few, and all of them are paired.

    Documents whose first common shingle is a frequent one share nothing but
    frequent ones, such as a passage that thousands quote.  They are put into
    classes by which frequent shingles they hold, and only the *leader* of each
    class, its smallest set, meets those of others.  A leader shares as much with another document
    as any member does, and is no larger, so if two members are alike, each is
    alike with the other's leader, and the leaders are alike too.
    """
    named = texts.join(undecided.withColumnRenamed("id", "doc_id"), "doc_id")
    held = named.select(F.col("doc_id").alias("id"), "component", shingles_of("text").alias("all")).checkpoint()
    held = held.select("id", "component", F.size("all").alias("size"), F.explode("all").alias("key"))
    counts = held.groupBy("key").agg(F.count("*").alias("documents"))
    order = Window.partitionBy("id").orderBy("documents", "key")
    frequent = F.when(F.col("documents") > RARE, F.col("key"))
    ranked = (held.join(counts, "key").withColumn("rank", F.row_number().over(order))
              .withColumn("class", F.sum(F.xxhash64(frequent).cast("decimal(38,0)")).over(Window.partitionBy("id"))))
    keys = ranked.filter((F.col("rank") <= _prefix(SIMILARITY / 100)) & (F.col("documents") > 1)).checkpoint()
    leaders = keys.groupBy("class", "component").agg(F.min(F.struct("size", "id")).alias("least")).select("least.id")
    common = keys.filter(F.col("documents") > RARE).join(leaders, "id", "left_semi")
    return _meeting(keys.filter(F.col("documents") <= RARE), keys).union(_meeting(common, common)).distinct()


def _prefix(shared: float) -> Column:
    """How many shingles of a set to look at to find one that it shares, if it shares this part of them."""
    return F.col("size") - F.ceil(F.col("size") * shared) + 1


def _meeting(larger: DataFrame, smaller: DataFrame) -> DataFrame:
    """Pairs (``a, b``) of sets that share a key and may be alike, the smaller set from ``smaller``.

    Of two alike sets, the smaller one shares eight ninths with the other, so
    only the first ninth of its shingles counts.  What documents merely quote
    is frequent and comes later, unless it makes them alike.
    """
    smaller = smaller.filter(F.col("rank") <= _prefix(2 * SIMILARITY / (100 + SIMILARITY))).select(
        "key", *(F.col(name).alias(f"other_{name}") for name in ("id", "component", "size", "rank")))
    # If the key is the first shingle that they share, no more than what follows it can be shared.
    left = F.least(F.col("size") - F.col("rank"), F.col("other_size") - F.col("other_rank")) + 1
    near = ((F.col("component") != F.col("other_component")) & (F.col("other_size") <= F.col("size"))
            & (left * (100 + SIMILARITY) >= (F.col("size") + F.col("other_size")) * SIMILARITY))
    return larger.join(smaller, "key").filter(near).select(
        F.least("id", "other_id").alias("a"), F.greatest("id", "other_id").alias("b"))


def find_groups(members: DataFrame, docs: DataFrame) -> DataFrame:
    """``id, component`` of documents that are linked, from their buckets (``key, id``)."""
    ends = members.groupBy("key").agg(F.min("id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    members = members.join(ends, "key").checkpoint()
    # The texts of documents that share a bucket at all, for both comparisons.
    texts = keyed_join(docs.select("doc_id", "text"), members.select(F.col("id").alias("doc_id")).distinct(), "doc_id").checkpoint()
    links = _confirmed(members.filter("id <> first").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct(), texts)
    groups = components(links)
    undecided = _undecided(members.filter("n > 2").select("key", "id"), groups).checkpoint()
    found = _confirmed(_by_rare_shingles(undecided, texts), texts)
    if found.isEmpty():
        return groups
    return components(groups.select(F.col("id").alias("a"), F.col("component").alias("b")).union(found))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every document.

    ``component_id`` is the smallest id that a document is linked with, over any
    number of links, and ``kept`` marks that document.  A text without words,
    or null, is linked with nothing.  Rows that share an id count as one document
    that is linked wherever any of its texts is; each gives a row.
    """
    checkpoint_dir(docs.sparkSession)
    sketches = docs.select("doc_id", set_sketch("text").alias("s")).select("doc_id", "s.*").checkpoint()
    classes = (sketches.filter("n_shingles > 0").groupBy("set_id")
               .agg(F.min("doc_id").alias("id"), F.any_value("bands").alias("bands")))
    buckets = classes.select(F.explode("bands").alias("key"), "id").distinct()
    groups = find_groups(buckets, docs)
    named = classes.select("set_id", "id").join(groups, "id", "left").select(
        "set_id", F.coalesce("component", "id").alias("component_id"))
    return (sketches.select("doc_id", "n_shingles", "set_id").join(named, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def keep_first(docs: DataFrame) -> DataFrame:
    """One document of each group of near-duplicates, with all its columns.

    Rows without an id can't be told apart by it: they stay as they are, and no other document goes for them.
    """
    named = docs.filter("doc_id is not null")
    kept = near_duplicates(named).filter("kept").select("doc_id").distinct()
    return (named.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
            .unionByName(docs.filter("doc_id is null")))
