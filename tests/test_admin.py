"""Admin log jobs against a plain sequential replay, plus small golden cases."""

import os
import re
from datetime import date, datetime

import pytest

from shortfall.operators import admin as AD
from shortfall.sources.tables import scan_table
from tests.conftest import data_dir
from tests.oracle import rows_of

import pandas as pd

URL = re.compile(r"^(https?|ftp)://[^\s/?#]+\S*$", re.IGNORECASE)
SCALES = [s for s in ("sf0.01", "odd") if os.path.isdir(data_dir(s))]

PRODUCT_FIELDS = {"lm_code": "str", "title": "str", "department_id": "str", "quantity": "int",
                  "collected_quantity": "int", "image_url": "str", "source": "str", "black_list": "bool"}
ASSEMBLY_FIELDS = {"order_number": "str", "task_id": "str", "status_str": "str", "assembly_zone": "str",
                   "assembler": "str", "timestamp": "ts", "black_list": "bool", "source_system": "str"}
LIMITS = {"product": {"lm_code": (50, True), "department_id": (10, False), "source": (100, False),
                      "image_url": (500, False)},
          "assembly": {"order_number": (50, True), "task_id": (100, True), "status_str": (50, True),
                       "assembly_zone": (50, False), "assembler": (255, False), "source_system": (100, True)}}


def _target(object_id):
    try:
        return int(object_id.strip())
    except ValueError:
        return None


def _log(spark, root):
    rows = [r.asDict() for r in scan_table(spark, root, "admin_actions").dropDuplicates().collect()]
    for r in rows:
        r["target"] = _target(r["object_id"])
    return sorted(rows, key=lambda r: (r["acted_at"], r["action_id"]))


def _parse(kind, value):
    if kind == "str":
        return value, True
    if value is None:
        return None, False
    v = value.strip()
    if kind == "int":
        if not re.fullmatch(r"[+-]?\d+", v):
            return None, False
        n = int(v)
        return n, -2 ** 31 <= n < 2 ** 31
    if kind == "bool":
        return v.lower() == "true", v.lower() in ("true", "false")
    try:
        datetime.fromisoformat(v)
        return v, True
    except ValueError:
        return None, False


def edits_model(spark, root):
    """Sequential replay of the edits: (model, id, field) -> (value, row's last edit time)."""
    tables = {"product": {r["id"]: r.asDict() for r in scan_table(spark, root, "products").collect()},
              "assembly": {r["id"]: r.asDict() for r in scan_table(spark, root, "assemblies").collect()}}
    keys = {"product": ("assembly_id", "lm_code", "quantity", "collected_quantity"),
            "assembly": ("order_number", "task_id")}
    holders = {m: {} for m in tables}
    for m, rows in tables.items():
        for i, r in rows.items():
            holders[m].setdefault(tuple(r[k] for k in keys[m]), set()).add(i)
    last, touched = {}, {}
    for r in _log(spark, root):
        model = r["model"]
        if r["action"] != "edit" or model not in tables or r["target"] not in tables[model]:
            continue
        fields = PRODUCT_FIELDS if model == "product" else ASSEMBLY_FIELDS
        if r["field"] not in fields:
            continue
        row = tables[model][r["target"]]
        parsed, ok = _parse(fields[r["field"]], r["value"])
        if not ok:
            continue
        new = dict(row, **{r["field"]: parsed})
        if any((required and not new[f]) or len(new[f] or "") > limit for f, (limit, required) in LIMITS[model].items()):
            continue
        if model == "product":
            if new["image_url"] and not URL.match(new["image_url"]):
                continue
            if new["collected_quantity"] > new["quantity"]:
                continue
        old_key, key = (tuple(x[k] for k in keys[model]) for x in (row, new))
        if holders[model].get(key, set()) - {r["target"]}:
            continue
        holders[model][old_key].discard(r["target"])
        holders[model].setdefault(key, set()).add(r["target"])
        tables[model][r["target"]] = new
        last[(model, r["target"], r["field"])] = r["value"]
        touched[(model, r["target"])] = r["acted_at"]
    return [(m, i, f, v, touched[(m, i)]) for (m, i, f), v in last.items()]


@pytest.mark.parametrize("scale", SCALES)
def test_edit_records_match_sequential_replay(spark, scale):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    root = data_dir(scale)
    outcomes = AD.edit_outcomes(scan_table(spark, root, "assemblies"), scan_table(spark, root, "products"),
                                AD.admin_log(scan_table(spark, root, "admin_actions")))
    got = AD.edit_result(outcomes).toPandas()
    expected = pd.DataFrame(edits_model(spark, root), columns=list(got.columns))
    assert rows_of(got) == rows_of(expected)


def patches_model(spark, root):
    staff = {r["id"]: r.asDict() for r in scan_table(spark, root, "staff").collect()}
    touched = {}
    for r in _log(spark, root):
        if r["model"] != "user" or r["action"] != "patch_profile" or r["target"] not in staff:
            continue
        field, value = r["field"], (r["value"] if r["value"] != "" else None)
        if field not in ("photo", "phone_number", "birth_date", "address", "telegram"):
            continue
        if field == "phone_number" and value is not None and len(value) > 15:
            continue
        if field == "telegram" and value is not None and len(value) > 100:
            continue
        if field == "birth_date" and value is not None:
            if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", value):
                continue
            try:
                value = date.fromisoformat(value)
            except ValueError:
                continue
        staff[r["target"]][field] = value
        touched[r["target"]] = r["acted_at"]
    return [(i, staff[i]["photo"], staff[i]["phone_number"], staff[i]["birth_date"], staff[i]["address"],
             staff[i]["telegram"], t) for i, t in touched.items()]


@pytest.mark.parametrize("scale", SCALES)
def test_patch_profiles_match_sequential_replay(spark, scale):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    root = data_dir(scale)
    _, result = AD.patch_profiles(scan_table(spark, root, "staff"), AD.admin_log(scan_table(spark, root, "admin_actions")))
    got = result.toPandas()
    expected = pd.DataFrame(patches_model(spark, root), columns=list(got.columns))
    assert rows_of(got) == rows_of(expected)


def test_edit_golden_cases(spark):
    # Tables and admin log rows made up for the test.
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    products = spark.createDataFrame(
        [(1, 10, "100", "2", "Bolt", None, 10, 4, None, False, datetime(2025, 12, 1), datetime(2025, 12, 1)),
         (2, 10, "200", "2", "Nut", None, 5, 0, None, False, datetime(2025, 12, 1), datetime(2025, 12, 1))],
        "id long, assembly_id long, lm_code string, department_id string, title string, image_url string, "
        "quantity int, collected_quantity int, source string, black_list boolean, created_at timestamp, "
        "updated_at timestamp")
    assemblies = spark.createDataFrame(
        [(10, "O1", "T1", "PARTIALLY_PICKED", "A", "Anna", datetime(2025, 12, 1), "assembly_tracker", False,
          datetime(2025, 12, 1), datetime(2025, 12, 1))],
        "id long, order_number string, task_id string, status_str string, assembly_zone string, assembler string, "
        "timestamp timestamp, source_system string, black_list boolean, created_at timestamp, updated_at timestamp")
    log = spark.createDataFrame([
        (1, datetime(2025, 12, 2, 1), "admin", "product", " 1", "edit", "quantity", "3"),        # 4 > 3: refused
        (2, datetime(2025, 12, 2, 2), "admin", "product", "1", "edit", "collected_quantity", "2"),
        (3, datetime(2025, 12, 2, 3), "admin", "product", "1", "edit", "quantity", "3"),         # now fine
        (4, datetime(2025, 12, 2, 4), "admin", "product", "2", "edit", "lm_code", "100"),        # 100,5,0 is new: ok
        (5, datetime(2025, 12, 2, 5), "admin", "product", "2", "edit", "missing_quantity", "1"),  # read-only
        (6, datetime(2025, 12, 2, 6), "admin", "assembly", "10", "edit", "black_list", "yes"),    # does not parse
        (7, datetime(2025, 12, 2, 7), "admin", "assembly", "10", "edit", "black_list", "true"),
        (7, datetime(2025, 12, 2, 7), "admin", "assembly", "10", "edit", "black_list", "true"),   # identical repeat
        (8, datetime(2025, 12, 2, 8), "admin", "product", "99", "edit", "title", "x"),           # no such row
    ], "action_id long, acted_at timestamp, actor string, model string, object_id string, action string, "
       "field string, value string")
    outcomes = AD.edit_outcomes(assemblies, products, AD.admin_log(log))
    result = {(r.model, r.id, r.field): (r.value, r.updated_at) for r in AD.edit_result(outcomes).collect()}
    assert result == {
        ("product", 1, "collected_quantity"): ("2", datetime(2025, 12, 2, 3)),
        ("product", 1, "quantity"): ("3", datetime(2025, 12, 2, 3)),
        ("product", 2, "lm_code"): ("100", datetime(2025, 12, 2, 4)),
        ("assembly", 10, "black_list"): ("true", datetime(2025, 12, 2, 7)),
    }
    new_products = {r.id: r for r in AD.apply_edits(products, outcomes, "product").collect()}
    assert (new_products[1].quantity, new_products[1].collected_quantity) == (3, 2)
    new_assemblies = AD.apply_edits(assemblies, outcomes, "assembly").collect()
    assert new_assemblies[0].black_list is True


def test_edits_are_judged_against_rows_as_they_stand(spark):
    # Tables and admin log rows made up for the test.
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    day = datetime(2025, 12, 1)
    products = spark.createDataFrame(
        [(i, task, code, "2", "Bolt", None, quantity, collected, None, False, day, day)
         for i, task, code, quantity, collected in [
             (1, 10, "100", 5, 0), (2, 10, "200", 5, 0), (3, 10, "300", 5, 0), (4, 10, "400", 2, 4),
             (5, 11, "100", 5, 0), (6, 11, "200", 5, 0), (7, None, "1", 1, 0)]],
        "id long, assembly_id long, lm_code string, department_id string, title string, image_url string, "
        "quantity int, collected_quantity int, source string, black_list boolean, created_at timestamp, "
        "updated_at timestamp")
    assemblies = spark.createDataFrame(
        [(i, order, task, "PICKED", "A", "Anna", day, "tracker", False, day, day)
         for i, order, task in [(10, "a|b", "c"), (11, "a", "x"), (12, "O2", "T2"), (13, "O3", "T2"), (14, "", "T9")]],
        "id long, order_number string, task_id string, status_str string, assembly_zone string, assembler string, "
        "timestamp timestamp, source_system string, black_list boolean, created_at timestamp, updated_at timestamp")
    steps = [
        ("product", 2, "lm_code", "100", "refused"),  # line 1 holds that key
        ("product", 2, "title", "Nut", "applied"),  # the refused code left no trace
        ("product", 4, "title", "Nut", "refused"),  # its row has 4 of 2 collected
        ("product", 4, "quantity", "1_000", "refused"),
        ("product", 4, "quantity", " 1000 ", "applied"),
        ("product", 1, "lm_code", "900", "applied"),
        ("product", 2, "lm_code", "900", "refused"),  # taken by the edit before
        ("product", 2, "lm_code", "100", "applied"),  # free by now
        ("product", 3, "lm_code", "200", "applied"),  # and so on along the chain
        ("product", 1, "lm_code", "300", "applied"),
        ("product", 2, "lm_code", "300", "refused"),
        ("product", 6, "lm_code", "300", "applied"),  # another task's line
        ("product", 7, "source", None, "applied"),
        ("product", 7, "missing_quantity", "1", "ignored"),
        ("assembly", 11, "task_id", "b|c", "applied"),  # not the key of task 10, though its text looks alike
        ("assembly", 13, "order_number", "O2", "refused"),
        ("assembly", 12, "task_id", "T3", "applied"),
        ("assembly", 13, "order_number", "O2", "applied"),
        ("assembly", 12, "task_id", "T2", "refused"),
        ("assembly", 14, "assembler", "Olga", "refused"),  # its order number is empty
        ("assembly", 14, "order_number", "O9", "applied"),
        ("assembly", 14, "timestamp", "soon", "refused"),
    ]
    log = spark.createDataFrame(
        [(i, day, "admin", model, str(target), "edit", field, value) for i, (model, target, field, value, _) in enumerate(steps)],
        "action_id long, acted_at timestamp, actor string, model string, object_id string, action string, "
        "field string, value string")
    outcomes = AD.edit_outcomes(assemblies, products, AD.admin_log(log))
    assert [r.status for r in outcomes.orderBy("action_id").collect()] == [step[-1] for step in steps]
    codes = {r.id: r.lm_code for r in AD.apply_edits(products, outcomes, "product").collect()}
    assert codes == {1: "300", 2: "100", 3: "200", 4: "400", 5: "100", 6: "300", 7: "1"}
    assert AD.edit_outcomes(assemblies, products, AD.admin_log(log.limit(0))).isEmpty()
