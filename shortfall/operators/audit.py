"""Stored rows that break the rules under which rows are saved.

Admin edits are refused while any field of their row breaks a rule, so such rows
are to be mended first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortfall.operators.maintain import ASSEMBLY_KEY, PRODUCT_KEY, may_repeat

# Longest text of each column, in characters.
ASSEMBLY_LIMITS = {"order_number": 50, "task_id": 100, "status_str": 50, "assembly_zone": 50, "assembler": 255, "source_system": 100}
PRODUCT_LIMITS = {"lm_code": 50, "department_id": 10, "source": 100, "image_url": 500}
WEB_ADDRESS = "(?i)^(https?|ftp)://"


def _any(conditions: list[Column]) -> Column:
    """Whether any condition holds; one that is NULL doesn't."""
    return F.greatest(F.lit(False), *conditions)


def _too_long(limits: dict[str, int]) -> Column:
    return _any([F.length(name) > limit for name, limit in limits.items()])


def _empty(*columns: str) -> Column:
    return _any([F.col(name) == "" for name in columns])


def _broken(table: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """``id, rule`` for each rule of a row's own values that it breaks, from one scan."""
    names = F.array_compact(F.array(*[F.when(broken, name) for name, broken in rules.items()]))
    return table.select("id", F.explode(names).alias("rule"))


def _repeated(table: DataFrame, key: list[str]) -> DataFrame:
    rows = may_repeat(table.select("id", *key), key)
    keys = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    return rows.join(keys, key, "left_semi").select("id", F.lit("duplicate_key").alias("rule"))


def broken_rules(assemblies: DataFrame, products: DataFrame) -> DataFrame:
    """One row per table, row and rule that the row breaks; a NULL breaks none."""
    tasks = _broken(assemblies, {
        "empty": _empty("order_number", "task_id", "status_str", "source_system"),
        "too_long": _too_long(ASSEMBLY_LIMITS),
    }).union(_repeated(assemblies, ASSEMBLY_KEY))
    lines = _broken(products, {
        "empty": _empty("lm_code"),
        "too_long": _too_long(PRODUCT_LIMITS),
        "bad_url": (F.col("image_url") != "") & ~F.col("image_url").rlike(WEB_ADDRESS),
        "over_collected": F.col("collected_quantity") > F.col("quantity"),
    }).union(_repeated(products, PRODUCT_KEY)).union(
        products.select("id", "assembly_id").filter("assembly_id IS NOT NULL")
        .join(assemblies.select(F.col("id").alias("assembly_id")), "assembly_id", "left_anti")
        .select("id", F.lit("no_parent").alias("rule")))
    named = [rows.select(F.lit(name).alias("table_name"), "id", "rule") for name, rows in (("assemblies", tasks), ("products", lines))]
    return named[0].union(named[1])
