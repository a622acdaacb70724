"""Duplicate reports and clean-up of rows left from before the unique keys.

The survivor of each key is found with a grouped ``max`` of
``(updated_at, id)`` - a partial aggregate, so a hot key is combined map-side
instead of being sorted in one window partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortfall.operators.joins import keyed_join
from shortfall.session import checkpoint_dir

ASSEMBLY_KEY = ["order_number", "task_id"]
PRODUCT_KEY = ["assembly_id", "lm_code", "quantity", "collected_quantity"]


def duplicate_keys(df: DataFrame, key: list[str]) -> DataFrame:
    """Keys held by more than one row, with ``count`` and ascending ``ids``.

    Keys are counted first (map-side combined); ids are gathered only for the
    keys that repeat.
    """
    counts = df.groupBy(*key).agg(F.count(F.lit(1)).alias("count")).filter(F.col("count") > 1)
    repeated = null_safe_join(df.select(*key, "id"), counts.select(*key), key, "left_semi")
    return repeated.groupBy(*key).agg(
        F.count(F.lit(1)).alias("count"), F.sort_array(F.collect_list("id")).alias("ids"))


def null_safe_join(left: DataFrame, right: DataFrame, key: list[str], how: str) -> DataFrame:
    """Join on ``key`` with NULL equal to NULL (NULL is a value of its own)."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in key], *[c for c in right.columns if c not in key])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"_r_{k}"]) for k in key])
    joined = left.join(r, cond, how)
    if how in ("left_semi", "left_anti"):
        return joined
    return joined.drop(*[f"_r_{k}" for k in key])


def survivors(df: DataFrame, key: list[str]) -> DataFrame:
    """Id of the row to keep per key: latest ``updated_at``, then highest id."""
    best = df.groupBy(*[F.col(k) for k in key]).agg(
        F.max(F.struct("updated_at", "id")).alias("_best"))
    return best.select(F.col("_best.id").alias("id"))


def may_repeat(df: DataFrame, key: list[str]) -> DataFrame:
    """Rows whose key may occur more than once, as its hash does.

    Only hashes are shuffled to find them, not rows; few rows remain, of which
    some may be alone with their key.
    """
    checkpoint_dir(df.sparkSession)
    coded = df.withColumn("_code", F.xxhash64(*key))
    codes = coded.groupBy("_code").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("_code").checkpoint()
    return keyed_join(coded, codes, "_code").drop("_code")


def dedup(df: DataFrame, key: list[str]) -> tuple[DataFrame, DataFrame]:
    """``(kept rows, dropped ids)``; running it twice changes nothing."""
    repeated = may_repeat(df.select(*key, "updated_at", "id"), key)
    dropped = repeated.select("id").join(survivors(repeated, key), "id", "left_anti").checkpoint()
    return keyed_join(df, dropped, "id", "left_anti"), dropped


def drop_children(products: DataFrame, parent_ids: DataFrame) -> DataFrame:
    """Products whose parent is not in ``parent_ids`` (column ``id``)."""
    return keyed_join(products, parent_ids.select(F.col("id").alias("assembly_id")), "assembly_id", "left_anti")
