"""How many lines will be picked short, from the same weekdays of past weeks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortfall.functions.expressions import local_date
from shortfall.operators.scope import outside_zone

WEEKS = 4  # averaged, so that one unusual day doesn't repeat itself


def short_lines_per_day(assemblies: DataFrame, products: DataFrame) -> DataFrame:
    """``department_id, date, lines``: lines picked short by the local day of their task, ignored ones too."""
    tasks = outside_zone(assemblies).select(F.col("id").alias("assembly_id"), local_date("created_at").alias("date"))
    short = products.filter((F.col("quantity") > F.col("collected_quantity")) & (F.col("department_id") != ""))
    return (short.select("assembly_id", "department_id").join(tasks, "assembly_id")
            .groupBy("department_id", "date").agg(F.count(F.lit(1)).alias("lines")))


def forecast_short_lines(assemblies: DataFrame, products: DataFrame, start: date, days: int = 7) -> DataFrame:
    """Expected and actual short lines per department for each of ``days`` days (7 at most) from ``start`` on.

    Only days before ``start`` are learned from; a department without a short
    line on one of them has no forecast.
    """
    daily = short_lines_per_day(assemblies, products)
    past = daily.filter(F.col("date") < F.lit(start))
    # Each past day adds to the forecast of the days that lie whole weeks after it.
    coming = F.sequence(F.lit(0), F.lit(days - 1))
    ahead = F.transform(coming, lambda i: F.date_add(F.lit(start), i))
    gap = F.datediff("day", "date")
    recent = (gap % 7 == 0) & (gap <= 7 * WEEKS)
    expected = (past.select("department_id", "date", "lines", F.explode(ahead).alias("day"))
                .groupBy("department_id", "day")
                .agg((F.coalesce(F.sum(F.when(recent, F.col("lines"))), F.lit(0)) / WEEKS).alias("predicted_lines")))
    actual = daily.filter(F.col("date") >= F.lit(start)).withColumnRenamed("date", "day")
    return expected.join(actual, ["department_id", "day"], "left").select(
        "department_id", F.col("day").alias("date"), "predicted_lines", F.coalesce("lines", F.lit(0).cast("long")).alias("actual_lines"))
