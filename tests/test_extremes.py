"""Lines at the edge of what the tables may hold; all rows are made up for the tests."""

from datetime import datetime

import pytest

from shortfall.operators import admin, reports
from shortfall.sources.tables import ADMIN_ACTIONS, ASSEMBLIES, PRODUCTS

NOW = datetime(2025, 11, 1)


def line(number, assembly, quantity, collected):
    return (number, assembly, "00000001", "1", "t", None, quantity, collected, None, False, NOW, NOW)


@pytest.mark.parametrize("report", [reports.derive_shortage, reports.line_severity])
def test_more_missing_than_an_int_holds_gives_null(spark, report):
    rows = report(spark.createDataFrame([line(1, 1, 2**31 - 1, -1), line(2, 1, 9, 1)], PRODUCTS)).orderBy("id").collect()
    assert [r.missing_quantity for r in rows] == [None, 8]


def test_ignored_line_without_stored_task_still_has_its_roll_up(spark):
    products = spark.createDataFrame([line(1, 77, 5, 1), line(2, 77, 9, 1)], PRODUCTS)
    log = spark.createDataFrame([(1, NOW, "a", "product", "1", "blacklist", None, None)], ADMIN_ACTIONS)
    _, _, result = admin.set_product_blacklist(products, spark.createDataFrame([], ASSEMBLIES), admin.admin_log(log))
    assert [(r.product_id, r.products_count, r.total_missing_quantity) for r in result.collect()] == [(1, 1, 8)]
