"""Page-visit jobs over the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortfall.functions import expressions as X
from shortfall.operators import visits as V
from shortfall.session import prepare, work_dir
from shortfall.sources.tables import PAGE_VISITS, Tables, table_path


def _tables(spark: SparkSession, root: str) -> Tables:
    prepare(spark)
    return Tables(spark, root)


def append_visits(visits: DataFrame, out_dir: str) -> str:
    """Append visits to the ``page_visits`` table, partitioned by visit date (UTC)."""
    path = table_path(out_dir, "page_visits")
    (visits.withColumn("visit_date", F.to_date("timestamp"))
     .write.mode("append").partitionBy("visit_date").parquet(path))
    return path


def read_visits(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(PAGE_VISITS).parquet(table_path(out_dir, "page_visits"))


def visit_log(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Clean and debounce the request log; append the visits; return what was written."""
    t = _tables(spark, root)
    out = out_dir or work_dir(spark, "visit_log")
    append_visits(V.visit_log(t.page_requests), out)
    return read_visits(spark, out).select(*V.VISIT_COLUMNS)


def visit_listing_page(spark: SparkSession, root: str) -> DataFrame:
    """The newest visits with their user names."""
    t = _tables(spark, root)
    return V.visit_listing_page(V.visit_log(t.page_requests), t.staff)


def search_visits(spark: SparkSession, root: str, text: str = "Statistics 203.0.113") -> DataFrame:
    """Admin search over visits by URL, client address and user name."""
    t = _tables(spark, root)
    return V.search_visits(V.visit_log(t.page_requests), t.staff, text)


def visit_labels(spark: SparkSession, root: str) -> DataFrame:
    """Display label of each visit: its page and minute."""
    return V.visit_log(_tables(spark, root).page_requests).select("request_id", X.visit_label().alias("label"))


def daily_page_usage(spark: SparkSession, root: str) -> DataFrame:
    """Visits, sessions and users per page and local day."""
    return V.daily_usage(V.visit_log(_tables(spark, root).page_requests))
