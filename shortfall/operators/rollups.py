"""Per-task roll-ups of the lines: visible line count and missing units.

The stored tables do not hold these; every job derives them with one partial
aggregate on ``assembly_id`` (map-side combined) and one join back to the tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortfall.functions import expressions as X
from shortfall.operators.joins import keyed_join


def assembly_rollups(products: DataFrame) -> DataFrame:
    """``(assembly_id, products_count, total_missing_quantity)`` over lines not ignored."""
    return (products.filter(~F.col("black_list"))
            .groupBy("assembly_id")
            .agg(F.count(F.lit(1)).alias("products_count"),
                 F.sum(X.missing_units()).alias("total_missing_quantity")))


def with_rollups(assemblies: DataFrame, products: DataFrame) -> DataFrame:
    """Tasks with ``products_count`` and ``total_missing_quantity`` (0 when none).

    Lines are summed up by task before they meet the tasks, so only one short
    row per task and partition is shuffled and sorted, not every line.
    """
    r = assembly_rollups(products).withColumnRenamed("assembly_id", "_rollup_id")
    return (assemblies.join(r, assemblies["id"] == r["_rollup_id"], "left")
            .drop("_rollup_id")
            .withColumns({
                "products_count": F.coalesce(F.col("products_count"), F.lit(0).cast("long")),
                "total_missing_quantity": F.coalesce(F.col("total_missing_quantity"),
                                                     F.lit(0).cast("long")),
            }))


def refresh_assembly_metrics(assemblies: DataFrame, products: DataFrame) -> DataFrame:
    """One row per task (repeated keys included) with its fresh roll-ups."""
    return with_rollups(assemblies.select("id"), products).select(
        F.col("id").alias("assembly_id"), "products_count", "total_missing_quantity")


def refresh_touched(assemblies: DataFrame, products: DataFrame, touched_ids: DataFrame) -> DataFrame:
    """Roll-ups of only the tasks in ``touched_ids`` (column ``assembly_id``)."""
    ids = touched_ids.select(F.col("assembly_id").alias("id")).filter(F.col("id").isNotNull()).distinct()
    scoped = keyed_join(assemblies.select("id"), ids, "id")
    lines = keyed_join(products, ids.withColumnRenamed("id", "assembly_id"), "assembly_id")
    return refresh_assembly_metrics(scoped, lines)
