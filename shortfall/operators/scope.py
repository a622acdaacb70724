"""Report scopes: which tasks and lines each report looks at.

Every report has its own scope (zone ``WH`` dropped or kept, ignored rows
dropped or kept, which filters apply).  ``Filters`` holds the optional user
filters; an absent or empty value applies no filter and filters combine with
AND.  Date filters are written as ranges on the raw UTC timestamp so that they
reach the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortfall.functions import expressions as X
from shortfall.session import REPORT_ZONE

CENTRAL_WAREHOUSE = "WH"


@dataclass(frozen=True)
class Filters:
    """Optional filters of the table, export and dashboard."""

    assembler_contains: str | None = None
    assembler_equals: str | None = None
    order_contains: str | None = None
    order_equals: str | None = None
    zone_contains: str | None = None
    department: str | None = None
    date_from: date | str | None = None
    date_to: date | str | None = None
    ids: tuple[int, ...] | None = None
    tz: str = REPORT_ZONE


def outside_zone(assemblies: DataFrame, zone: str = CENTRAL_WAREHOUSE) -> DataFrame:
    """Drop tasks of exactly ``zone``; tasks without a zone are kept."""
    z = F.col("assembly_zone")
    return assemblies.filter(z.isNull() | (z != F.lit(zone)))


def not_ignored(df: DataFrame) -> DataFrame:
    return df.filter(~F.col("black_list"))


def with_shortage(products: DataFrame, threshold: int = X.CRITICAL_THRESHOLD) -> DataFrame:
    """Add ``missing_quantity`` (long) and ``is_critical``; a supplied value is replaced."""
    return products.withColumns({
        "missing_quantity": X.missing_units(),
        "is_critical": X.missing_units() > F.lit(threshold),
    })


def with_department(assemblies: DataFrame, products: DataFrame, department: str) -> DataFrame:
    """Tasks holding any line, ignored or not, of exactly ``department``.

    A semi-join: each task appears once however many of its lines match.
    """
    hits = products.filter(F.col("department_id") == F.lit(department)).select(
        F.col("assembly_id").alias("_dept_assembly_id"))
    return assemblies.join(hits, assemblies["id"] == hits["_dept_assembly_id"], "left_semi")


def apply_assembly_filters(assemblies: DataFrame, products: DataFrame | None, f: Filters,
                           use: tuple[str, ...]) -> DataFrame:
    """Apply the filters named in ``use`` to the tasks."""
    a = assemblies
    cond: Column = F.lit(True)
    if "ids" in use and f.ids:
        cond = cond & F.col("id").isin(list(f.ids))
    if "assembler_contains" in use and f.assembler_contains:
        cond = cond & F.coalesce(X.contains_ci("assembler", f.assembler_contains), F.lit(False))
    if "assembler_equals" in use and f.assembler_equals:
        cond = cond & (F.col("assembler") == F.lit(f.assembler_equals))
    if "order_contains" in use and f.order_contains:
        cond = cond & F.coalesce(X.contains_ci("order_number", f.order_contains), F.lit(False))
    if "order_equals" in use and f.order_equals:
        cond = cond & (F.col("order_number") == F.lit(f.order_equals))
    if "zone_contains" in use and f.zone_contains:
        cond = cond & F.coalesce(X.contains_ci("assembly_zone", f.zone_contains), F.lit(False))
    if "dates" in use and (f.date_from or f.date_to):
        cond = cond & X.in_local_dates("created_at", f.date_from, f.date_to, f.tz)
    a = a.filter(cond)
    if "department" in use and f.department and products is not None:
        a = with_department(a, products, f.department)
    return a


# Which filters each report honours, and whether it drops zone WH / ignored tasks.
TABLE_FILTERS = ("ids", "assembler_contains", "order_equals", "department", "zone_contains", "dates")
EXPORT_FILTERS = ("assembler_equals", "order_contains", "dates")
DASHBOARD_FILTERS = ("ids", "assembler_contains", "department", "dates")
CHART_FILTERS = ("dates",)


def table_assemblies(assemblies: DataFrame, products: DataFrame, f: Filters) -> DataFrame:
    """Shortage-table scope: not ignored, outside ``WH``, table filters."""
    a = outside_zone(not_ignored(assemblies))
    return apply_assembly_filters(a, products, f, TABLE_FILTERS)


def dashboard_assemblies(assemblies: DataFrame, products: DataFrame | None = None,
                         f: Filters | None = None) -> DataFrame:
    """Dashboard scope: outside ``WH``, ignored tasks included, dashboard filters."""
    a = outside_zone(assemblies)
    if f is None:
        return a
    return apply_assembly_filters(a, products, f, DASHBOARD_FILTERS)


def export_assemblies(assemblies: DataFrame, f: Filters) -> DataFrame:
    """Export scope: every zone and ignored task, export filters."""
    return apply_assembly_filters(assemblies, None, f, EXPORT_FILTERS)


def chart_assemblies(assemblies: DataFrame, f: Filters | None = None) -> DataFrame:
    """Chart scope: all tasks; only the date filter applies."""
    if f is None:
        return assemblies
    return apply_assembly_filters(assemblies, None, f, CHART_FILTERS)


def lines_in_scope(products: DataFrame, scoped_assemblies: DataFrame) -> DataFrame:
    """Lines whose parent is in scope, with the parent's order, picker and time.

    One inner join on the task id; lines without a parent in scope drop out.
    """
    parents = scoped_assemblies.select(
        F.col("id").alias("_parent_id"),
        "order_number",
        "task_id",
        "assembler",
        F.col("created_at").alias("parent_created_at"),
    )
    lines = with_shortage(products)
    return (lines.join(parents, lines["assembly_id"] == parents["_parent_id"], "inner")
            .drop("_parent_id"))
