"""Statistics page jobs: each reads a table folder and returns one statistic.

The dashboard scope is the tasks outside zone ``WH`` (ignored tasks included)
and all their lines (ignored lines included); roll-up based statistics count
only lines that are not ignored.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortfall.functions import expressions as X
from shortfall.operators import charts as C
from shortfall.operators import forecast, together
from shortfall.operators import stats as S
from shortfall.operators.rollups import with_rollups
from shortfall.operators.scope import Filters, chart_assemblies, dashboard_assemblies, lines_in_scope
from shortfall.session import prepare
from shortfall.sources.tables import Tables

# Parameters of the period and department reports.
NOVEMBER = ("2025-11-01", "2025-11-30")
REPORT_DAY = "2025-11-17"


def _tables(spark: SparkSession, root: str) -> Tables:
    prepare(spark)
    return Tables(spark, root)


def _lines(t: Tables, f: Filters | None = None) -> DataFrame:
    return lines_in_scope(t.products, dashboard_assemblies(t.assemblies, t.products, f))


def _tasks(t: Tables, f: Filters | None = None) -> DataFrame:
    return with_rollups(dashboard_assemblies(t.assemblies, t.products, f), t.products)


def total_stats(spark: SparkSession, root: str) -> DataFrame:
    """Headline dashboard totals over tasks outside zone WH and all their lines."""
    t = _tables(spark, root)
    return S.total_stats(dashboard_assemblies(t.assemblies), _lines(t))


def assembler_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per picker: tasks, roll-up sums, last activity, mean gap between tasks, busiest local hour."""
    return S.assembler_stats(_tasks(_tables(spark, root)))


def filtered_assembler_stats(spark: SparkSession, root: str, date_from: str = NOVEMBER[0],
                             date_to: str = NOVEMBER[1], department: str = "7") -> DataFrame:
    """Picker statistics for a period and a department; a task counts once."""
    t = _tables(spark, root)
    f = Filters(date_from=date_from, date_to=date_to, department=department)
    return S.assembler_stats(_tasks(t, f))


def department_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per product department: lines, units, distinct SKUs, tasks and pickers, and pick rate."""
    return S.department_stats(_lines(_tables(spark, root)))


def approx_department_reach(spark: SparkSession, root: str) -> DataFrame:
    """Department reach with HyperLogLog estimates of distinct SKUs, tasks and pickers."""
    return S.approx_department_reach(_lines(_tables(spark, root)))


def department_flags(spark: SparkSession, root: str) -> DataFrame:
    """Per department: flags for many missing units or a low pick rate."""
    return S.department_flags(_lines(_tables(spark, root)))


def top_missing_products(spark: SparkSession, root: str) -> DataFrame:
    """The 20 SKU/title/department groups with the most missing units."""
    return S.top_missing_products(_lines(_tables(spark, root)))


def product_frequency(spark: SparkSession, root: str) -> DataFrame:
    """The 15 SKU/title groups short-picked most often, with active days and last sighting."""
    return S.product_frequency(_lines(_tables(spark, root)))


def repeated_products(spark: SparkSession, root: str, day: str = REPORT_DAY) -> DataFrame:
    """SKU groups short-picked more than once on the report day."""
    t = _tables(spark, root)
    return S.repeated_products(_lines(t, Filters(date_from=day, date_to=day)))


def repeated_product_details(spark: SparkSession, root: str, day: str = REPORT_DAY) -> DataFrame:
    """Every line of the report day for each repeated SKU group."""
    t = _tables(spark, root)
    return S.repeated_product_details(_lines(t, Filters(date_from=day, date_to=day)))


def daily_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per local creation day: tasks and their roll-up sums."""
    return S.daily_stats(_tasks(_tables(spark, root)))


def hourly_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per local hour of day: tasks and mean roll-ups."""
    return S.hourly_stats(_tasks(_tables(spark, root))).select(
        F.col("hour").cast("int"), "count", "avg_products", "avg_missing")


def daily_trend(spark: SparkSession, root: str) -> DataFrame:
    """Tasks created per local day (not cumulative)."""
    t = _tables(spark, root)
    return S.daily_trend(dashboard_assemblies(t.assemblies))


def critical_by_department(spark: SparkSession, root: str) -> DataFrame:
    """Critical lines per department, blanks kept."""
    return S.critical_by_department(_lines(_tables(spark, root)))


def critical_by_assembler(spark: SparkSession, root: str) -> DataFrame:
    """Critical lines per picker."""
    return S.critical_by_assembler(_lines(_tables(spark, root)))


def critical_by_product(spark: SparkSession, root: str) -> DataFrame:
    """The 10 SKU/title groups with the most missing units on critical lines."""
    return S.critical_by_product(_lines(_tables(spark, root)))


def critical_by_time(spark: SparkSession, root: str) -> DataFrame:
    """The 10 local date-hour slots with the most critical lines."""
    return S.critical_by_time(_lines(_tables(spark, root)))


def critical_total(spark: SparkSession, root: str) -> DataFrame:
    """Number of critical lines in the dashboard scope."""
    return S.critical_total(_lines(_tables(spark, root)))


def products_in_scope(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard-scope lines with their parent's order, picker and creation time."""
    from shortfall.operators.reports import products_in_scope_columns
    return products_in_scope_columns(_lines(_tables(spark, root)))


def assemblies_with_department(spark: SparkSession, root: str, department: str = "7") -> DataFrame:
    """Tasks with any line (ignored or not) of the department, with the match count."""
    t = _tables(spark, root)
    hits = (t.products.filter(F.col("department_id") == F.lit(department))
            .groupBy("assembly_id").agg(F.count(F.lit(1)).alias("matched_lines")))
    a = t.assemblies.select("id", "order_number", "task_id")
    return a.join(hits, a["id"] == hits["assembly_id"], "inner").select(
        "id", "order_number", "task_id", "matched_lines")


# --- charts (all tasks, zone WH and ignored ones included) -------------------


def chart_daily_assemblies(spark: SparkSession, root: str) -> DataFrame:
    """Chart data: all tasks per local day."""
    t = _tables(spark, root)
    return C.chart_daily_assemblies(chart_assemblies(t.assemblies))


def chart_assembler_performance(spark: SparkSession, root: str) -> DataFrame:
    """Chart data: the 10 busiest pickers with mean lines and missing units."""
    t = _tables(spark, root)
    return C.chart_assembler_performance(with_rollups(chart_assemblies(t.assemblies), t.products))


def chart_department_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Chart data: the 10 departments with the most lines."""
    t = _tables(spark, root)
    return C.chart_department_distribution(t.products)


def chart_missing_trend(spark: SparkSession, root: str) -> DataFrame:
    """Chart data: roll-up sums per local day over all tasks."""
    t = _tables(spark, root)
    return C.chart_missing_trend(with_rollups(chart_assemblies(t.assemblies), t.products))


def chart_series(spark: SparkSession, root: str) -> DataFrame:
    """All four charts as aligned label and series arrays."""
    t = _tables(spark, root)
    tasks = with_rollups(chart_assemblies(t.assemblies), t.products)
    return C.chart_series(
        C.chart_daily_assemblies(chart_assemblies(t.assemblies)),
        C.chart_assembler_performance(tasks),
        C.chart_department_distribution(t.products),
        C.chart_missing_trend(tasks),
    )


def dashboard_document(spark: SparkSession, root: str, date_from: str | None = None,
                       date_to: str | None = None) -> DataFrame:
    """The whole statistics page for a period, a JSON object per line, the period first."""
    from shortfall.plans.document import statistics_document
    t = _tables(spark, root)
    return statistics_document(t.assemblies, t.products, Filters(date_from=date_from, date_to=date_to))


def assembler_flags(spark: SparkSession, root: str) -> DataFrame:
    """Pickers with their missing units, flagged above 100."""
    label = F.when(F.coalesce("assembler", F.lit("")) == "", "Не указан").otherwise(F.col("assembler"))
    return assembler_stats(spark, root).select(
        "assembler", label.alias("label"), "total_missing", X.assembler_flag().alias("high_missing"))


FORECAST_FROM = date(2025, 12, 25)


def forecast_short_lines(spark: SparkSession, root: str, start: date = FORECAST_FROM) -> DataFrame:
    """Short lines to expect per department on each of the seven days from ``start`` on."""
    t = _tables(spark, root)
    return forecast.forecast_short_lines(t.assemblies, t.products, start)


def short_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products that run short in the same tasks more often than chance."""
    t = _tables(spark, root)
    return together.short_together(t.assemblies, t.products)
