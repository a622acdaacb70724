"""Physical plans: no Python in statistics, filters and column pruning reach the scan,
no single-partition exchange over the facts."""

import pytest

from shortfall.plans.catalog import JOBS
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
STATISTICS = ["total_stats", "assembler_stats", "department_stats", "top_missing_products", "product_frequency",
              "daily_stats", "hourly_stats", "critical_by_product", "critical_by_time", "chart_series",
              "filtered_assembler_stats", "shortage_table", "table_totals", "assembly_detail", "staff_directory",
              "dimension_counts", "duplicate_products", "refresh_assembly_metrics", "export_column_widths"]


def _plan(spark, name):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        df = JOBS[name](spark, data_dir("sf0.01"))
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


@pytest.mark.parametrize("name", STATISTICS)
def test_statistics_run_without_python(spark, name):
    plan = _plan(spark, name)
    assert not any(node in plan for node in PYTHON_NODES), plan


@pytest.mark.parametrize("name", ["filtered_assembler_stats", "table_totals", "repeated_products"])
def test_date_filter_reaches_the_scan(spark, name):
    plan = _plan(spark, name)
    assert "GreaterThanOrEqual(created_at" in plan and "LessThan(created_at" in plan, plan


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(spark, "department_stats")
    products_scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "lm_code" in line]
    assert products_scan, plan
    assert all("title" not in line and "image_url" not in line for line in products_scan), products_scan


@pytest.mark.parametrize("name", ["department_stats", "assembler_stats", "daily_stats",
                                  "refresh_assembly_metrics", "duplicate_assemblies"])
def test_no_single_partition_exchange(spark, name):
    plan = _plan(spark, name)
    assert "SinglePartition" not in plan.replace("BroadcastExchange", ""), plan
