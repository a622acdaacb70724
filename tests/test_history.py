"""The whole admin log against a plain replay, action by action."""

import os
from datetime import date, datetime, timedelta

import pytest

from shortfall.plans.maintenance import apply_admin_actions, change_history
from shortfall.sources.tables import SCHEMAS, read_written, scan_table
from tests.conftest import data_dir
from tests.test_admin import ASSEMBLY_FIELDS, LIMITS, PRODUCT_FIELDS, URL, _parse, _target

SCALES = [s for s in ("sf0.01", "odd") if os.path.isdir(data_dir(s))]
TABLES = {"assembly": "assemblies", "product": "products", "country": "countries", "city": "cities", "store": "stores",
          "role": "roles", "department": "departments", "user": "staff"}
BELOW = {"assembly": ("product", "assembly_id"), "country": ("city", "country_id"), "city": ("store", "city_id")}
KEYS = {"product": ("assembly_id", "lm_code", "quantity", "collected_quantity"), "assembly": ("order_number", "task_id")}
STATUS = {"set_working": "Работа", "set_vacation": "Отпуск", "set_sick": "Больничный"}


def _text(value):
    if isinstance(value, datetime):
        return value.strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    return None if value is None else str(value).lower() if isinstance(value, bool) else str(value)


class Replay:
    """The tables as dictionaries, changed by one action after another."""

    def __init__(self, spark, root):
        self.rows = {m: {r["id"]: r.asDict() for r in scan_table(spark, root, t).collect()} for m, t in TABLES.items()}
        self.below, self.holders, self.texts, self.history = {}, {}, {}, []
        for above, (model, key) in BELOW.items():
            for i, row in self.rows[model].items():
                self.below.setdefault((above, row[key]), []).append((model, i))
        for model, names in KEYS.items():
            for i, row in self.rows[model].items():
                self.holders.setdefault((model, *(row[n] for n in names)), set()).add(i)

    def delete(self, model, i):
        row = self.rows[model].pop(i, None)
        if row is None:
            return 0
        if model in KEYS:
            self.holders[(model, *(row[n] for n in KEYS[model]))].discard(i)
        return 1 + sum(self.delete(*child) for child in self.below.get((model, i), ()))

    def edit(self, model, i, field, value):
        """Whether a task or line takes the value."""
        fields = PRODUCT_FIELDS if model == "product" else ASSEMBLY_FIELDS
        if field not in fields:
            return False
        parsed, fits = _parse(fields[field], value)
        row = self.rows[model][i]
        new = {**row, field: parsed}
        if not fits or any((needed and not new[f]) or len(new[f] or "") > limit for f, (limit, needed) in LIMITS[model].items()):
            return False
        if model == "product" and ((new["image_url"] and not URL.match(new["image_url"])) or new["collected_quantity"] > new["quantity"]):
            return False
        old_key, key = ((model, *(r[n] for n in KEYS[model])) for r in (row, new))
        if self.holders.get(key, set()) - {i}:
            return False
        self.holders[old_key].discard(i)
        self.holders.setdefault(key, set()).add(i)
        self.rows[model][i] = new
        return True

    def act(self, a):
        model, i, action, field, value = a["model"], _target(a["object_id"]), a["action"], a["field"], a["value"]
        if i not in self.rows.get(model, {}):
            return
        if action == "delete":
            self.history.append((a["action_id"], a["acted_at"], a["actor"], model, i, None, None, None, self.delete(model, i)))
            return
        if action == "edit" and model in KEYS:
            if not self.edit(model, i, field, value):
                return
            value = value.strip().lower() if field == "black_list" else value
        elif action in ("blacklist", "unblacklist") and model == "product":
            field, value = "black_list", str(action == "blacklist").lower()
        elif action in ("activate", "deactivate") and model == "user":
            field, value = "is_active", str(action == "activate").lower()
        elif action in STATUS and model == "user":
            field, value = "status_work", STATUS[action]
        elif action == "patch_profile" and model == "user":
            value = value or None
            if field not in ("photo", "phone_number", "birth_date", "address", "telegram"):
                return
            if len(value or "") > {"phone_number": 15, "telegram": 100}.get(field, 1 << 30):
                return
            if field == "birth_date" and value is not None:
                try:
                    date.fromisoformat(value)
                except ValueError:
                    return
        else:
            return
        old = self.texts.get((model, i, field), _text(self.stored[model][i][field]))
        self.texts[(model, i, field)] = value
        self.history.append((a["action_id"], a["acted_at"], a["actor"], model, i, field, old, value, 0))

    def run(self, log):
        self.stored = {m: dict(rows) for m, rows in self.rows.items()}
        for a in sorted(log, key=lambda a: (a["acted_at"], a["action_id"])):
            self.act(a)
        return self.history


@pytest.mark.parametrize("scale", SCALES)
def test_history_equals_a_plain_replay(spark, scale):
    root = data_dir(scale)
    got = change_history(spark, root)
    replay = Replay(spark, root)
    expected = replay.run([r.asDict() for r in scan_table(spark, root, "admin_actions").dropDuplicates().collect()])
    rows = [tuple(r) for r in got.collect()]
    assert sorted(rows) == sorted(expected, key=lambda r: r[0])


def _tables(spark, folder, **rows):
    """Write made-up rows as tables; columns that a row leaves out are null."""
    for name in (*TABLES.values(), "admin_actions", "page_requests"):
        schema = SCHEMAS[name]
        data = [tuple(r.get(f, False if f == "black_list" else None) for f in schema.fieldNames()) for r in rows.get(name, [])]
        spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")


def test_deleted_rows_free_their_keys_and_take_no_action(spark, scratch_dir):
    day = datetime(2025, 12, 1)
    # Tables and admin log made up for the test.
    task = {"status_str": "PICKED", "source_system": "tracker", "timestamp": day, "updated_at": day}
    line = {"assembly_id": 10, "quantity": 5, "collected_quantity": 0, "updated_at": day}
    steps = [("product", 2, "edit", "lm_code", "100"),  # line 1 holds the key
             ("product", 1, "delete", None, None),
             ("product", 2, "edit", "lm_code", "100"),  # free by now
             ("product", 1, "edit", "title", "Bolt"),  # too late
             ("product", 1, "delete", None, None),
             ("product", 2, "blacklist", None, None),
             ("assembly", 11, "edit", "order_number", "O1"),  # tasks 10 and 12 hold the key
             ("assembly", 10, "delete", None, None),
             ("assembly", 11, "edit", "order_number", "O1"),  # task 12 still does
             ("product", 2, "unblacklist", None, None),
             ("assembly", 12, "delete", None, None),
             ("assembly", 11, "edit", "order_number", "O1"),
             ("country", 1, "delete", None, None)]
    _tables(spark, scratch_dir,
            assemblies=[{**task, "id": i, "order_number": order, "task_id": "T"} for i, order in [(10, "O1"), (11, "O2"), (12, "O1")]],
            products=[{**line, "id": i, "lm_code": code} for i, code in [(1, "100"), (2, "200"), (3, "300")]],
            countries=[{"id": 1, "name": "A"}], cities=[{"id": 5, "name": "B", "country_id": 1}], stores=[{"id": 7, "name": "C", "city_id": 5}],
            staff=[{"id": 1, "username": "anna", "city_id": 5, "role_id": 3}],
            admin_actions=[{"action_id": i, "acted_at": day + timedelta(hours=i), "actor": "anna", "model": m, "object_id": f" {target}",
                            "action": action, "field": field, "value": value} for i, (m, target, action, field, value) in enumerate(steps)])
    out = f"{scratch_dir}/out"
    changed = {(r.model, r.id): (r.state, r.fields) for r in apply_admin_actions(spark, scratch_dir, out).collect()}
    history = {r.action_id: (r.old_value, r.new_value, r.removed_rows) for r in read_written(spark, out, "change_history").collect()}
    assert history == {1: (None, None, 1), 2: ("200", "100", 0), 5: ("false", "true", 0), 7: (None, None, 3), 10: (None, None, 1),
                       11: ("O2", "O1", 0), 12: (None, None, 3)}
    assert changed == {("product", 1): ("deleted", []), ("product", 2): ("deleted", ["black_list", "lm_code"]), ("product", 3): ("deleted", []),
                       ("assembly", 10): ("deleted", []), ("assembly", 11): ("changed", ["order_number"]), ("assembly", 12): ("deleted", []),
                       ("country", 1): ("deleted", []), ("city", 5): ("deleted", []), ("store", 7): ("deleted", []),
                       ("user", 1): ("changed", ["city_id"])}
    assert [(r.id, r.order_number) for r in read_written(spark, out, "assemblies").collect()] == [(11, "O1")]
    assert read_written(spark, out, "products").isEmpty() and read_written(spark, out, "stores").isEmpty()
    assert [(r.city_id, r.role_id) for r in read_written(spark, out, "staff").collect()] == [(None, 3)]
