"""The statistics document holds what each block's own query returns."""

import json
from datetime import date

from pyspark.sql import functions as F

from shortfall.operators.scope import Filters
from shortfall.plans import dashboard
from shortfall.plans.document import statistics_document
from shortfall.sources.tables import scan_table
from tests.conftest import data_dir

BLOCKS = ["total_stats", "assembler_stats", "department_stats", "top_missing_products", "product_frequency",
          "repeated_products", "repeated_product_details", "daily_stats", "hourly_stats", "daily_trend",
          "critical_total", "critical_by_department", "critical_by_assembler", "critical_by_product", "critical_by_time"]


def _plain(text):
    return sorted((k, round(v, 6) if isinstance(v, float) else v) for k, v in json.loads(text).items())


def test_blocks_match_their_queries(spark):
    root = data_dir("sf0.001")
    rows = dashboard.dashboard_document(spark, root).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    assert list(dict.fromkeys(r.block for r in rows)) == ["period", *BLOCKS]
    last_day = date.fromisoformat(json.loads(rows[0].content)["period_to"])
    for name in BLOCKS:
        day = {"day": str(last_day)} if name.startswith("repeated") else {}
        own = getattr(dashboard, name)(spark, root, **day)
        own = own.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"})).collect()
        assert sorted(map(str, (_plain(r.content) for r in rows if r.block == name))) == sorted(
            str(_plain(r[0])) for r in own), name


def test_document_of_an_empty_period(spark):
    root = data_dir("sf0.001")
    tables = [scan_table(spark, root, name) for name in ("assemblies", "products")]
    found = statistics_document(*tables, Filters(date_from="1999-01-01", date_to="1999-01-02")).orderBy("position").collect()
    assert [r.block for r in found] == ["period", "total_stats", "critical_total"]
    assert json.loads(found[0].content) == {"period_from": "1999-01-01", "period_to": "1999-01-02"}
