"""Shortage table, export, detail view, labels and filter-list jobs."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortfall.functions import expressions as X
from shortfall.operators import reports as R
from shortfall.operators.rollups import refresh_assembly_metrics as _refresh
from shortfall.operators.scope import Filters
from shortfall.session import prepare, work_dir
from shortfall.sources.tables import Tables

# The table view's filters as the store's staff use them: one picker, one month, one department.
TABLE_FILTERS = Filters(assembler_contains="анна", date_from="2025-11-01", date_to="2025-11-30",
                        department="7")
TABLE_PAGE_SIZE = 50


def _tables(spark: SparkSession, root: str) -> Tables:
    prepare(spark)
    return Tables(spark, root)


def shortage_table(spark: SparkSession, root: str, filters: Filters = TABLE_FILTERS) -> DataFrame:
    """The filtered, labelled and numbered shortage table."""
    t = _tables(spark, root)
    return R.shortage_rows(t.assemblies, t.products, filters).select(*R.SHORTAGE_COLUMNS)


def table_page(spark: SparkSession, root: str, number: int = 3, filters: Filters = TABLE_FILTERS) -> DataFrame:
    """One page of the shortage table."""
    t = _tables(spark, root)
    return R.shortage_page(t.assemblies, t.products, filters, number, TABLE_PAGE_SIZE).select(
        "row_number", "assembly_id", "product_id", "order_number", "assembler", "lm_code",
        "missing_quantity")


def table_totals(spark: SparkSession, root: str, filters: Filters = TABLE_FILTERS) -> DataFrame:
    """Rows shown and tasks in scope above the shortage table."""
    t = _tables(spark, root)
    return R.table_totals(t.assemblies, t.products, filters)


def scoped_assemblers(spark: SparkSession, root: str, filters: Filters = TABLE_FILTERS) -> DataFrame:
    """Distinct picker values in the shortage table's scope."""
    t = _tables(spark, root)
    return R.scoped_assemblers(t.assemblies, t.products, filters)


def scoped_zones(spark: SparkSession, root: str, filters: Filters = TABLE_FILTERS) -> DataFrame:
    """Distinct zones in the shortage table's scope, ranked."""
    t = _tables(spark, root)
    return R.scoped_zones(t.assemblies, t.products, filters)


def departments_numeric(spark: SparkSession, root: str) -> DataFrame:
    """All departments ranked as numbers first, then text."""
    return R.sorted_values(_tables(spark, root).products, "department_id", numeric=True)


def departments_lexical(spark: SparkSession, root: str) -> DataFrame:
    """All departments ranked in text order."""
    return R.sorted_values(_tables(spark, root).products, "department_id")


def all_assemblers(spark: SparkSession, root: str) -> DataFrame:
    """All non-blank picker names ranked in text order."""
    return R.sorted_values(_tables(spark, root).assemblies, "assembler").select("rank", "assembler")


def assembly_detail(spark: SparkSession, root: str) -> DataFrame:
    """Detail header of each task with visible and critical counts and percent picked."""
    t = _tables(spark, root)
    return R.assembly_detail(t.assemblies, t.products)


def record_labels(spark: SparkSession, root: str) -> DataFrame:
    """Display labels of tasks and lines."""
    t = _tables(spark, root)
    return R.record_labels(t.assemblies, t.products)


def product_thumbnails(spark: SparkSession, root: str) -> DataFrame:
    """Thumbnail address of each line's image."""
    return R.product_thumbnails(_tables(spark, root).products)


def line_severity(spark: SparkSession, root: str) -> DataFrame:
    """Highlight class of each line: critical, short or complete."""
    return R.line_severity(_tables(spark, root).products)


def derive_shortage(spark: SparkSession, root: str) -> DataFrame:
    """Missing units and critical flag of each line."""
    return R.derive_shortage(_tables(spark, root).products)


def refresh_assembly_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Fresh roll-ups of every task."""
    t = _tables(spark, root)
    return _refresh(t.assemblies, t.products)


def export_job(spark: SparkSession, root: str, filters: Filters = Filters(),
               out_dir: str | None = None, export_zone: str = "UTC") -> DataFrame:
    """The flat export: writes it as CSV under a time-stamped name and returns its rows."""
    t = _tables(spark, root)
    rows = R.export_rows(t.assemblies, t.products, filters, export_zone)
    folder = out_dir or work_dir(spark, "export")
    stamp = datetime.now(timezone.utc).strftime("%Y%m%d_%H%M%S")
    path = R.write_export(rows, folder, stamp, "parquet")
    written = spark.read.parquet(path)
    R.write_export(written, folder, stamp, "csv")
    return written


def export_column_widths(spark: SparkSession, root: str, filters: Filters = Filters()) -> DataFrame:
    """Sheet column widths of the export."""
    t = _tables(spark, root)
    return R.export_column_widths(R.export_lines(t.assemblies, t.products, filters), R.EXPORT_HEADERS)


def nested_assemblies(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Every task as one nested document with its lines; also written as JSON lines."""
    t = _tables(spark, root)
    docs = R.nested_assemblies(t.assemblies, t.products)
    folder = out_dir or work_dir(spark, "nested_assemblies")
    docs.write.parquet(f"{folder}/nested_assemblies.parquet")
    written = spark.read.parquet(f"{folder}/nested_assemblies.parquet")
    written.write.json(f"{folder}/nested_assemblies.json")
    return written


def assembly_pick_class(spark: SparkSession, root: str) -> DataFrame:
    """Class of each task by percent picked; none for a task without a visible line."""
    return assembly_detail(spark, root).select("id", "percent_collected", F.when(
        F.col("visible_products") > 0, X.collected_class()).alias("pick_class"))
