"""Paging, the export and nested documents on made-up tasks; estimates against exact counts."""

import glob
import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from shortfall.operators.ordering import page
from shortfall.operators.reports import EXPORT_HEADERS
from shortfall.operators.scope import Filters
from shortfall.plans import dashboard, reports
from shortfall.sources.tables import ASSEMBLIES, PRODUCTS, write_table
from tests.conftest import data_dir


@pytest.mark.parametrize("deepest", [0, 10_000])
def test_pages_make_up_the_whole_table(spark, deepest):
    rows = spark.range(0, 95).select((F.col("id") * 37 % 10).alias("v"), "id").repartition(7)
    pages = [page(rows, [F.desc("v"), F.asc("id")], n, 20, deepest=deepest).collect() for n in range(1, 7)]
    assert [len(p) for p in pages] == [20, 20, 20, 20, 15, 0]
    found = sorted((r.row_number, r.v, r.id) for p in pages for r in p)
    expected = sorted((i * 37 % 10, i) for i in range(95))
    expected.sort(key=lambda row: (-row[0], row[1]))
    assert found == [(n, *row) for n, row in enumerate(expected, 1)]


def test_page_of_the_unfiltered_table(spark):
    whole = reports.shortage_table(spark, data_dir("sf0.01"), Filters()).filter("row_number between 101 and 150")
    part = reports.table_page(spark, data_dir("sf0.01"), 3, Filters())
    assert part.count() == 50
    assert sorted(part.collect()) == sorted(whole.select(*part.columns).collect())


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Tasks and lines made up for the test: one task has an ignored line, one has no lines and blank fields."""
    root = str(tmp_path_factory.mktemp("tables"))
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    times = {"created_at": datetime(2025, 12, 1, 20, 5), "updated_at": datetime(2025, 12, 2)}
    tasks = [{"id": 1, "order_number": "A1", "task_id": "t1", "status_str": "PICKED", "assembly_zone": "WH", "assembler": "Anna Lee",
              "timestamp": datetime(2025, 12, 1), "source_system": "s", "black_list": True, **times},
             {"id": 2, "order_number": "A2", "task_id": "t2", "status_str": "NEW", "assembly_zone": "", "assembler": None,
              "timestamp": datetime(2025, 12, 3), "source_system": "s", "black_list": False, **times}]
    lines = [{"id": i, "assembly_id": 1, "lm_code": code, "department_id": dept, "title": title, "quantity": 9,
              "collected_quantity": got, "black_list": ignored, **times}
             for i, code, dept, title, got, ignored in [(5, "10", "7", 'Nail, "big"', 8, False), (6, "11", None, "", 2, True), (7, "12", "3", "Saw", 8, False)]]
    write_table(spark.createDataFrame(tasks, ASSEMBLIES), root, "assemblies")
    write_table(spark.createDataFrame(lines, PRODUCTS), root, "products")
    return root


def test_export_rows_and_files(spark, folder, tmp_path):
    rows = [tuple(r) for r in reports.export_job(spark, folder, out_dir=str(tmp_path)).orderBy(EXPORT_HEADERS[0]).collect()]
    task = ("A1", "t1", "WH", "Anna Lee", "01.12.2025", "20:05")
    expected = [
        (1, "A2", "t2", "-", "Не указан", "01.12.2025", "20:05", "-", "-", "Нет товаров", 0, "NEW", 0),
        (2, *task, "11", "-", "Без названия", 7, "PICKED", 3),
        (3, *task, "10", "7", 'Nail, "big"', 1, "PICKED", 3),
        (4, *task, "12", "3", "Saw", 1, "PICKED", 3),
    ]
    assert rows == expected
    written = spark.read.option("header", True).option("escape", "\\").csv(glob.glob(f"{tmp_path}/*.csv")[0])
    assert written.columns == EXPORT_HEADERS
    assert sorted(tuple(r) for r in written.collect()) == [tuple(map(str, r)) for r in expected]
    widths = {r.position: r.width for r in reports.export_column_widths(spark, folder).collect()}
    assert widths == {i: max(len(h), *(len(str(r[i - 1])) for r in expected)) + 2 for i, h in enumerate(EXPORT_HEADERS, 1)}


def test_nested_documents(spark, folder, tmp_path):
    docs = {r.id: r for r in reports.nested_assemblies(spark, folder, str(tmp_path)).collect()}
    first = docs[1]
    assert (first.assembler_short, first.products_count, first.total_missing_quantity) == ("Lee", 2, 2)
    assert [(p.id, p.missing_quantity, p.is_critical) for p in first.products] == [(6, 7, True), (5, 1, False), (7, 1, False)]
    assert (docs[2].assembler_short, docs[2].products_count, docs[2].products) == ("", 0, [])
    files = glob.glob(f"{tmp_path}/nested_assemblies.json/*.json")
    written = [json.loads(line) for name in files for line in open(name, encoding="utf-8")]
    assert {d["id"]: [p["lm_code"] for p in d["products"]] for d in written} == {1: ["11", "10", "12"], 2: []}


def test_estimated_reach_is_near_the_exact_counts(spark):
    root = data_dir("sf0.1")
    exact = {r.department_id: r for r in dashboard.department_stats(spark, root).collect()}
    found = {r.department_id: r for r in dashboard.approx_department_reach(spark, root).collect()}
    assert found.keys() == exact.keys()
    for department, r in found.items():
        assert r.product_count == exact[department].product_count
        for what in ("products", "assemblies", "assemblers"):
            count = exact[department][f"unique_{what}"]
            assert abs(r[f"approx_unique_{what}"] - count) <= 0.05 * count
