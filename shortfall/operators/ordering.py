"""Ordering, numbering, top-k and paging.

``number_rows`` gives every row its position in a global order without a
window over the whole table (which Spark would run in a single task): the frame
is range-partitioned and sorted, each partition counts its rows, and a running
sum of those counts (one row per partition, a size bound by construction) gives
each partition its offset.  The tagged frame is checkpointed first so the
numbering is stable even if an executor is lost and a task re-runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shortfall.session import checkpoint_dir

DEEPEST = 10_000  # rows up to the end of a page for which each task keeps its best rows in memory
_ROW_BITS = 33  # monotonically_increasing_id keeps the record number in the low 33 bits


def number_rows(df: DataFrame, order: list[Column], name: str = "row_number") -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order``.

    ``order`` must break every tie, or equal rows get an arbitrary order.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    tagged = (df.orderBy(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_mono", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0).cast("long")),
    ).select("_part", "_offset")
    # One row per partition of the sort: bounded by the partition count.
    numbered = tagged.join(F.broadcast(offsets), "_part").withColumn(
        name,
        (F.col("_offset") + (F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), _ROW_BITS)) + 1)
        .cast("long"),
    )
    return numbered.drop("_part", "_mono", "_offset")


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``order`` with their position.

    ``orderBy().limit()`` plans as ``TakeOrderedAndProject``: each partition
    keeps its own k best rows, so only k rows per partition move.  The rank
    window then runs over at most k rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def page(df: DataFrame, order: list[Column], number: int, size: int, name: str = "row_number",
         deepest: int = DEEPEST) -> DataFrame:
    """Page ``number`` (from 1) of ``size`` rows of ``df`` in ``order``, with each row's position in the whole.

    Each partition keeps the rows that may come up to the end of the page, so that
    the table is neither shuffled nor sorted for them.  A page that ends beyond
    ``deepest`` rows is cut from the numbered table instead.
    """
    first = (number - 1) * size
    if first + size > deepest:
        return number_rows(df, order, name).filter(F.col(name).between(first + 1, first + size))
    rows = df.orderBy(*order).offset(first).limit(size)
    return rows.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("long") + first)
