"""Dashboard statistics.

Inputs are the scoped tasks (with roll-ups where needed) and the scoped lines
from :func:`shortfall.operators.scope.lines_in_scope`.  Line statistics count
ignored lines; picker and time statistics use the roll-ups, which do not - so
their totals need not agree.

Every statistic is a grouped aggregate that Spark runs as partial (map-side)
plus final aggregation, so a hot key (one SKU on a tenth of all lines, one
picker on 5% of tasks) is combined before the shuffle.  Distinct counts use
Spark's ``Expand`` plan, which spreads a hot group over the distinct values.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortfall.functions import expressions as X
from shortfall.operators.ordering import top_k
from shortfall.session import REPORT_ZONE

_MINUTE_MICROS = 60_000_000.0


def total_stats(scoped_assemblies: DataFrame, lines: DataFrame) -> DataFrame:
    """Headline totals: one row."""
    per_task = lines.groupBy("assembly_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~F.col("black_list")).alias("visible"),
        F.sum("missing_quantity").alias("missing"),
        F.sum(F.col("quantity").cast("long")).alias("required"),
        F.sum(F.col("collected_quantity").cast("long")).alias("collected"),
        F.count_if(F.col("is_critical")).alias("critical"),
    )
    tasks = scoped_assemblies.select(F.col("id").alias("assembly_id"))
    joined = tasks.join(per_task, "assembly_id", "left")
    zero = F.lit(0).cast("long")
    agg = joined.agg(
        F.count(F.lit(1)).alias("total_assemblies"),
        F.coalesce(F.sum("lines"), zero).alias("total_products"),
        F.count_if(F.col("visible") > 0).alias("assemblies_with_products"),
        F.coalesce(F.sum("missing"), zero).alias("total_missing"),
        F.coalesce(F.sum("required"), zero).alias("total_required"),
        F.coalesce(F.sum("collected"), zero).alias("total_collected"),
        F.coalesce(F.sum("critical"), zero).alias("critical_products"),
    )
    return agg.select(
        "total_assemblies",
        "total_products",
        "assemblies_with_products",
        (F.col("total_assemblies") - F.col("assemblies_with_products")).alias("assemblies_without_products"),
        "total_missing",
        "total_required",
        "total_collected",
        X.safe_rate("total_collected", "total_required").alias("collection_rate"),
        "critical_products",
        X.safe_rate("critical_products", "total_products").alias("critical_percentage"),
        X.safe_ratio("total_products", "total_assemblies").alias("avg_products_per_assembly"),
    )


def assembler_stats(tasks_with_rollups: DataFrame, tz: str = REPORT_ZONE) -> DataFrame:
    """Per picker (NULL and '' separate groups): counts, roll-up sums, gaps, peak hour.

    Two chained aggregates and no join: first per (picker, local hour), then
    per picker, where the busiest hour is the max of ``(count, -hour)``.  The
    mean gap between consecutive tasks telescopes to ``(last - first) / (n - 1)``,
    so no per-picker sort is needed.
    """
    hourly = tasks_with_rollups.groupBy(
        "assembler", X.local_hour("created_at", tz).alias("hour")
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("products_count").alias("products"),
        F.sum("total_missing_quantity").alias("missing"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )
    per = hourly.groupBy("assembler").agg(
        F.sum("n").alias("assembly_count"),
        F.sum("products").alias("total_products"),
        F.sum("missing").alias("total_missing"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_activity"),
        F.max(F.struct(F.col("n"), (-F.col("hour")).alias("neg_hour"))).alias("peak"),
    )
    span = (F.unix_micros("last_activity") - F.unix_micros("first_at")) / F.lit(_MINUTE_MICROS)
    return per.select(
        "assembler",
        "assembly_count",
        "total_products",
        "total_missing",
        (F.col("total_products") / F.col("assembly_count")).alias("avg_products_per_assembly"),
        "last_activity",
        F.when(F.col("assembly_count") > 1, span / (F.col("assembly_count") - 1)).alias("avg_time_between"),
        F.concat((-F.col("peak.neg_hour")).cast("string"), F.lit(":00")).alias("peak_hour"),
        F.col("peak.n").alias("peak_hour_count"),
    )


def department_stats(lines: DataFrame) -> DataFrame:
    """Per non-blank department: lines, units, distinct SKUs, tasks and pickers, pick rate."""
    agg = lines.filter(X.non_blank("department_id")).groupBy("department_id").agg(
        F.count(F.lit(1)).alias("product_count"),
        F.sum("missing_quantity").alias("total_missing"),
        F.sum(F.col("quantity").cast("long")).alias("total_required"),
        F.sum(F.col("collected_quantity").cast("long")).alias("total_collected"),
        F.count_distinct("lm_code").alias("unique_products"),
        F.count_distinct("assembly_id").alias("unique_assemblies"),
        F.count_distinct("assembler").alias("unique_assemblers"),
    )
    return agg.select(
        "department_id", "product_count", "total_missing", "total_required", "total_collected",
        (F.col("total_missing") / F.col("product_count")).alias("avg_missing"),
        "unique_products", "unique_assemblies", "unique_assemblers",
        X.safe_rate("total_collected", "total_required").alias("collection_rate"),
        X.safe_ratio("product_count", "unique_assemblies").alias("avg_per_assembly"),
    )


def approx_department_reach(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """As :func:`department_stats` reach, with HyperLogLog++ sketches instead of exact sets.

    Sketches merge map-side, so no distinct value list is ever shuffled; at
    ``rsd=0.01`` the estimates stay well inside 5% relative error.
    """
    return lines.filter(X.non_blank("department_id")).groupBy("department_id").agg(
        F.count(F.lit(1)).alias("product_count"),
        F.approx_count_distinct("lm_code", rsd).cast("double").alias("approx_unique_products"),
        F.approx_count_distinct("assembly_id", rsd).cast("double").alias("approx_unique_assemblies"),
        F.approx_count_distinct("assembler", rsd).cast("double").alias("approx_unique_assemblers"),
    )


def department_flags(lines: DataFrame, missing_limit: int = 500, rate_floor: float = 80.0) -> DataFrame:
    """Warning flags per department: too many missing units, or a low pick rate."""
    agg = lines.filter(X.non_blank("department_id")).groupBy("department_id").agg(
        F.sum("missing_quantity").alias("total_missing"),
        F.sum(F.col("quantity").cast("long")).alias("required"),
        F.sum(F.col("collected_quantity").cast("long")).alias("collected"),
    )
    rate = X.safe_rate("collected", "required")
    return agg.select(
        "department_id", "total_missing", rate.alias("collection_rate"),
        (F.col("total_missing") > missing_limit).alias("high_missing"),
        (rate < rate_floor).alias("low_rate"),
    )


def top_missing_products(lines: DataFrame, k: int = 20) -> DataFrame:
    agg = lines.groupBy("lm_code", "title", "department_id").agg(
        F.sum("missing_quantity").alias("total_missing"),
        F.count(F.lit(1)).alias("occurrences"),
        F.max("missing_quantity").try_cast("int").alias("max_missing"),
        F.count_distinct("assembly_id").alias("assemblies_count"),
        F.count_distinct("assembler").alias("assemblers_count"),
    ).withColumn("avg_missing", F.col("total_missing") / F.col("occurrences"))
    order = [F.desc("total_missing"), F.asc_nulls_first("lm_code"), F.asc_nulls_first("title"),
             F.asc_nulls_first("department_id")]
    return top_k(agg, order, k).select(
        "rank", "lm_code", "title", "department_id", "total_missing", "occurrences",
        "avg_missing", "max_missing", "assemblies_count", "assemblers_count")


def product_frequency(lines: DataFrame, k: int = 15, tz: str = REPORT_ZONE) -> DataFrame:
    agg = lines.groupBy("lm_code", "title").agg(
        F.count(F.lit(1)).alias("total_occurrences"),
        F.count_distinct(X.local_date("parent_created_at", tz)).alias("days_active"),
        F.max("parent_created_at").alias("last_seen"),
    ).withColumn("avg_per_day", F.expr("total_occurrences div days_active"))
    order = [F.desc("total_occurrences"), F.asc_nulls_first("lm_code"), F.asc_nulls_first("title")]
    return top_k(agg, order, k).select(
        "rank", "lm_code", "title", "total_occurrences", "days_active", "avg_per_day", "last_seen")


def lines_on_day(lines: DataFrame, day: date | str, tz: str = REPORT_ZONE) -> DataFrame:
    return lines.filter(X.in_local_dates("parent_created_at", day, day, tz))


def repeated_products(day_lines: DataFrame) -> DataFrame:
    """(SKU, title, department) groups seen more than once on the day (HAVING count > 1)."""
    return (day_lines.groupBy("lm_code", "title", "department_id")
            .agg(F.count(F.lit(1)).alias("today_count"))
            .filter(F.col("today_count") > 1))


def repeated_product_details(day_lines: DataFrame, tz: str = REPORT_ZONE) -> DataFrame:
    """Each repeated group with every line of its SKU that day (matched on SKU alone)."""
    groups = repeated_products(day_lines).select(
        F.col("lm_code").alias("_g_lm_code"), "title", "department_id")
    details = day_lines.select(
        F.col("lm_code").alias("_d_lm_code"),
        F.col("id").alias("product_id"),
        "order_number",
        F.col("missing_quantity").try_cast("int").alias("missing_quantity"),
        X.local_format("parent_created_at", "HH:mm", tz).alias("time"),
        "assembler",
    )
    joined = groups.join(details, groups["_g_lm_code"] == details["_d_lm_code"], "inner")
    return joined.select(
        F.col("_g_lm_code").alias("lm_code"), "title", "department_id", "product_id",
        "order_number", "missing_quantity", "time", "assembler")


def daily_stats(tasks_with_rollups: DataFrame, tz: str = REPORT_ZONE) -> DataFrame:
    return tasks_with_rollups.groupBy(X.local_date("created_at", tz).alias("date")).agg(
        F.count(F.lit(1)).alias("count"),
        F.sum("products_count").alias("total_products"),
        F.sum("total_missing_quantity").alias("total_missing"),
    )


def hourly_stats(tasks_with_rollups: DataFrame, tz: str = REPORT_ZONE) -> DataFrame:
    return tasks_with_rollups.groupBy(X.local_hour("created_at", tz).alias("hour")).agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("products_count").alias("avg_products"),
        F.avg("total_missing_quantity").alias("avg_missing"),
    )


def daily_trend(scoped_assemblies: DataFrame, tz: str = REPORT_ZONE) -> DataFrame:
    """Tasks per local day; each day's count stands alone (not cumulative)."""
    return scoped_assemblies.groupBy(X.local_date("created_at", tz).alias("date")).agg(
        F.count(F.lit(1)).alias("count"))


def critical_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("is_critical"))


def critical_by_department(lines: DataFrame) -> DataFrame:
    return critical_lines(lines).groupBy("department_id").agg(
        F.count(F.lit(1)).alias("count"),
        F.sum("missing_quantity").alias("total_missing"),
    ).withColumn("avg_missing", F.col("total_missing") / F.col("count"))


def critical_by_assembler(lines: DataFrame) -> DataFrame:
    return critical_lines(lines).groupBy("assembler").agg(
        F.count(F.lit(1)).alias("count"),
        F.sum("missing_quantity").alias("total_missing"),
    )


def critical_by_product(lines: DataFrame, k: int = 10) -> DataFrame:
    agg = critical_lines(lines).groupBy("lm_code", "title").agg(
        F.count(F.lit(1)).alias("count"),
        F.sum("missing_quantity").alias("total_missing"),
        F.count_distinct("assembly_id").alias("assemblies"),
    )
    order = [F.desc("total_missing"), F.asc_nulls_first("lm_code"), F.asc_nulls_first("title")]
    return top_k(agg, order, k).select("rank", "lm_code", "title", "count", "total_missing", "assemblies")


def critical_by_time(lines: DataFrame, k: int = 10, tz: str = REPORT_ZONE) -> DataFrame:
    agg = critical_lines(lines).groupBy(
        X.local_date("parent_created_at", tz).alias("date"),
        X.local_hour("parent_created_at", tz).alias("hour"),
    ).agg(F.count(F.lit(1)).alias("count"))
    order = [F.desc("count"), F.asc("date"), F.asc("hour")]
    return top_k(agg, order, k).select("rank", "date", F.col("hour").cast("int"), "count")


def critical_total(lines: DataFrame) -> DataFrame:
    return lines.agg(F.count_if(F.col("is_critical")).alias("critical_total"))
