"""Turning the raw request log into page visits.

Steps: drop untracked requests (assets, admin, AJAX), normalise the URL, find
the client address, debounce repeat hits per (session, URL) - identical
repeated rows count once - and keep only rows the visit table can hold.

The debounce keeps a hit only when at least 30 s have passed since the last
*kept* hit of the same key, so it is a sequential walk, not a window aggregate
(a ``lag`` would measure from the last *seen* hit).  Each key's hits are cut
into pieces of an hour, which are walked by different tasks.  A piece must know
the last hit kept before it.  Mostly there is a pause before a piece, and it
doesn't matter.  Without a pause, what a piece makes of each state it may be
entered in is worked out first (``piece_paths``), and these few outcomes are
then followed from piece to piece (``follow``).
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shortfall.functions import expressions as X
from shortfall.operators.joins import keyed_join
from shortfall.session import checkpoint_dir

DEBOUNCE_SECONDS = 30
VISIT_KEY = ["session_key", "url"]

# Column limits of the visit table; longer rows are not written.
VISIT_LIMITS = {"session_key": 40, "url": 500, "full_url": 1000, "referer": 500, "method": 10}

VISIT_COLUMNS = ["request_id", "session_key", "user_id", "url", "full_url", "ip_address",
                 "referer", "user_agent", "method", "timestamp"]


def distinct_requests(requests: DataFrame) -> DataFrame:
    """Identical repeated rows count once."""
    return requests.dropDuplicates()


def tracked_requests(requests: DataFrame) -> DataFrame:
    return requests.filter(X.is_tracked("path", "x_requested_with"))


def shape_visits(requests: DataFrame) -> DataFrame:
    return requests.select(
        "request_id", "session_key", "user_id",
        X.normalize_url("full_url").alias("url"),
        "full_url",
        X.client_ip("x_forwarded_for", "remote_addr").alias("ip_address"),
        F.coalesce("referer", F.lit("")).alias("referer"),
        F.coalesce("user_agent", F.lit("")).alias("user_agent"),
        "method",
        F.col("ts").alias("timestamp"),
    )


NEVER = -(1 << 62)  # time of the last kept hit where there is none


def _kept(gap_us: int):
    """Whether each of the sorted rows ``(key..., last kept before the piece, time)`` is kept.

    Copies of a row are dropped with it, as no time passes between them.
    """

    def walk(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        piece, last = None, NEVER
        for columns in batches:
            keep = []
            for *at, before, time in zip(*(column.tolist() for column in columns)):
                if at != piece:
                    piece, last = at, before
                keep.append(time - last >= gap_us)
                if keep[-1]:
                    last = time
            yield pd.Series(keep, dtype=bool)

    # Not deterministic, so that the sort below it is never optimised away.
    return F.pandas_udf(walk, "boolean").asNondeterministic()


def piece_paths(gap_us: int, piece_us: int):
    """For each hit that may be the first kept one of a piece, the last one that is kept then.

    Takes rows sorted by all columns: key, chain, piece, seed and time.  The first kept
    hit is in the first ``gap_us`` of the piece or the next one after that.  Walks from all
    of them go on at once, and join where they meet.
    """

    def paths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, walks, entering, names = None, deque(), False, None

        def ends() -> list[tuple]:
            return [(*at, entry, last) for last, entries in walks for entry in entries]

        for batch in batches:
            names, done = batch.columns[:-1], []
            for *here, time in batch.itertuples(index=False, name=None):
                if here != at:
                    done += ends()
                    at, walks, entering = here, deque(), True
                moved: list[int] = []
                while walks and time - walks[0][0] >= gap_us:
                    entries = walks.popleft()[1]
                    entries.extend(moved)
                    moved = entries
                if entering and not (walks and walks[-1][0] == time):
                    moved.append(time)
                    entering = time < at[-2] * piece_us + gap_us
                if moved:
                    walks.append((time, moved))
            yield pd.DataFrame(done, columns=[*names, "entry", "last"])
        if names is not None:
            yield pd.DataFrame(ends(), columns=[*names, "entry", "last"])

    return paths


def follow(gap_us: int):
    """The last hit kept before each piece, from sorted ``(key..., chain, piece, seed, entry, last)``."""

    def carry(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chain, piece, before, last = None, None, NEVER, NEVER
        for batch in batches:
            found = []
            for *at, number, seed, entry, end in batch.itertuples(index=False, name=None):
                if at != chain:
                    chain, piece, last = at, None, seed
                if number != piece:
                    piece, before = number, last
                    found.append((*at, number, before))
                if last == before and entry - before >= gap_us:
                    last = end
            yield pd.DataFrame(found, columns=[*batch.columns[:-3], "before"])

    return carry


def _last_before(hits: DataFrame, keys: list[str], gap_us: int, piece_us: int) -> DataFrame | None:
    """``(key, piece, before)`` of pieces that no pause separates from the one before, or None if all are."""
    order = Window.partitionBy("_key").orderBy("_piece")
    # Only hits near the edges of a piece can be so close to those of another.
    since_start = F.pmod("_us", F.lit(piece_us))
    near_edges = hits.filter((since_start < gap_us) | (since_start >= piece_us - gap_us))
    ends = near_edges.groupBy("_key", "_piece").agg(F.min("_us").alias("first"), F.max("_us").alias("last"))
    pieces = (ends.withColumn("goes_on", F.coalesce(F.col("first") - F.lag("last").over(order) < gap_us, F.lit(False)))
              .withColumn("is_followed", F.coalesce(F.lead("goes_on").over(order), F.lit(False)))
              .withColumn("_chain", F.max(F.when(~F.col("goes_on"), F.col("_piece"))).over(order))
              .filter("goes_on OR is_followed").select("_key", "_piece", "_chain").checkpoint())
    if pieces.isEmpty():
        return None
    rows = [*keys, "_chain", "_piece", "_seed"]
    types = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in hits.select(*keys).schema)
    chained = keyed_join(hits.select("_key", *keys, "_piece", "_seed", "_us"), pieces, ["_key", "_piece"], "inner").select(*rows, "_us")
    outcomes = (chained.repartition(*keys, "_piece").sortWithinPartitions(*rows, "_us")
                .mapInPandas(piece_paths(gap_us, piece_us), f"{types}, _chain long, _piece long, _seed long, entry long, last long"))
    return (outcomes.repartition(*keys, "_chain").sortWithinPartitions(*rows, "entry")
            .mapInPandas(follow(gap_us), f"{types}, _chain long, _piece long, before long")
            .select(F.struct(*keys).alias("_key"), "_piece", "before").checkpoint())


def debounce(df: DataFrame, keys: list[str] = VISIT_KEY, time_col: str = "timestamp",
             tie: str = "request_id", seconds: int = DEBOUNCE_SECONDS,
             prev_kept: str | None = None, piece_seconds: int = 3600) -> DataFrame:
    """Rows kept by the debounce, each key walked in ``(time, tie)`` order.

    ``prev_kept`` optionally names a column with the key's last kept time (in
    epoch microseconds) from an earlier run, which seeds the walk.  However busy
    a key is, no task walks more than ``piece_seconds`` of it at once.  Only the
    columns compared go through Python.
    """
    checkpoint_dir(df.sparkSession)
    gap_us, piece_us = seconds * 1_000_000, piece_seconds * 1_000_000
    time = F.unix_micros(time_col)
    piece = F.floor(time / piece_us)
    last: Column = F.lit(NEVER) if prev_kept is None else F.coalesce(F.col(prev_kept).cast("long"), F.lit(NEVER))
    # A struct, as nulls in it equal each other.
    hits = df.withColumns({"_key": F.struct(*keys), "_us": time, "_seed": last, "_piece": piece})
    known = _last_before(hits, keys, gap_us, piece_us)
    if known is not None:
        hits, last = keyed_join(hits, known, ["_key", "_piece"], "left"), F.coalesce("before", last)
    # Times and pieces are worked out again after the shuffle, which is cheaper than to shuffle them.
    ordered = hits.repartition(*keys, piece).sortWithinPartitions(*keys, time_col, tie)
    kept = ordered.withColumn("_keep", _kept(gap_us)(*keys, piece, last, time)).filter("_keep")
    return kept.select(*[c for c in df.columns if c != prev_kept])


def within_limits() -> Column:
    """Whether the visit table can hold a row."""
    cond = F.lit(True)
    for column, limit in VISIT_LIMITS.items():
        cond = cond & ~F.coalesce(F.length(column) > limit, F.lit(False))
    return cond


def writable(visits: DataFrame, fits: str | None = None) -> DataFrame:
    """Rows the visit table can hold (a kept but over-long row still restarted the timer).

    ``fits`` optionally names a column that tells so, where it was worked out earlier.
    """
    return visits.filter(within_limits() if fits is None else F.col(fits))


def visit_log(requests: DataFrame, seconds: int = DEBOUNCE_SECONDS) -> DataFrame:
    """Visits of the request log; identical repeats count once (dropped inside the walk)."""
    # Lengths are checked first, so that the debounce shuffles only texts that the caller reads.
    candidates = shape_visits(tracked_requests(requests)).withColumn("_fits", within_limits())
    return writable(debounce(candidates, seconds=seconds), "_fits").select(*VISIT_COLUMNS)


def daily_usage(visits: DataFrame) -> DataFrame:
    """Visits, sessions and known users per page and local day."""
    return visits.groupBy("url", X.local_date("timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("visits"), F.countDistinct("session_key").alias("sessions"), F.countDistinct("user_id").alias("users"))


def with_usernames(visits: DataFrame, staff: DataFrame) -> DataFrame:
    users = staff.select(F.col("id").alias("user_id"), "username")
    return visits.join(users, "user_id", "left")


def search_visits(visits: DataFrame, staff: DataFrame, text: str) -> DataFrame:
    v = with_usernames(visits, staff)
    return v.filter(X.matches_all_terms(["url", "ip_address", "username"], text)).select(
        "request_id", "url", "ip_address", "username")


def visit_listing_page(visits: DataFrame, staff: DataFrame, number: int = 1, size: int = 100) -> DataFrame:
    """Page ``number`` of visits, newest first (``request_id`` breaks ties)."""
    from shortfall.operators.ordering import top_k

    order = [F.desc("timestamp"), F.desc("request_id")]
    best = top_k(visits, order, number * size)
    page = best.filter(F.col("rank") > (number - 1) * size)
    return with_usernames(page, staff).select(
        "rank", "request_id", "url", "username", "ip_address", "timestamp", "method")
