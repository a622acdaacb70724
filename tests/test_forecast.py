"""The forecast of short lines on made-up tasks and on the test tables."""

from datetime import date, datetime, timedelta

from shortfall.operators.forecast import forecast_short_lines
from shortfall.sources.tables import ASSEMBLIES, PRODUCTS, scan_table
from tests.conftest import data_dir

START = date(2025, 12, 25)


def test_forecast_is_the_mean_of_the_same_weekdays(spark):
    # Tasks and lines made up for the test; local days begin at 17:00 UTC.
    tasks = [(1, "A", datetime(2025, 12, 17, 17)), (2, None, datetime(2025, 12, 4, 3)), (3, "WH", datetime(2025, 12, 18, 3)),
             (4, "A", datetime(2025, 12, 25, 3)), (5, "A", datetime(2025, 10, 2, 3))]
    lines = [(1, "7"), (1, "7"), (2, "7"), (3, "7"), (4, "7"), (4, "new"), (1, ""), (1, None), (5, "old")]
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assemblies = spark.createDataFrame([{"id": i, "assembly_zone": zone, "created_at": at} for i, zone, at in tasks], ASSEMBLIES)
    products = spark.createDataFrame([{"id": i, "assembly_id": task, "department_id": d, "quantity": 2, "collected_quantity": 1}
                                      for i, (task, d) in enumerate(lines)], PRODUCTS)
    found = {(r.department_id, r.date): (r.predicted_lines, r.actual_lines) for r in forecast_short_lines(assemblies, products, START).collect()}
    expected = {(d, START + timedelta(days=i)): (0.0, 0) for d in ("7", "old") for i in range(7)}
    expected["7", START] = (0.75, 1)
    assert found == expected


def test_forecast_beats_repeating_last_week(spark):
    tables = [scan_table(spark, data_dir("sf0.1"), name) for name in ("assemblies", "products")]
    rows = forecast_short_lines(*tables, START).collect()
    before = {(r.department_id, r.date): r.actual_lines for r in forecast_short_lines(*tables, START - timedelta(days=7)).collect()}
    error = sum(abs(r.predicted_lines - r.actual_lines) for r in rows)
    assert error < sum(abs(before.get((r.department_id, r.date - timedelta(days=7)), 0) - r.actual_lines) for r in rows)
