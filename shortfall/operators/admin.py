"""Replaying the admin action log over the stored tables.

Every operator returns new frames; nothing is changed in place.  Log rules
shared by all of them:

* identical repeated rows act once (``dropDuplicates``);
* ``object_id`` is trimmed of blanks and must name an existing row (semi-join);
* actions apply in ``(acted_at, action_id)`` order, so "the last one wins" is a
  grouped ``max_by`` over that pair - no sort of the whole log is needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortfall.functions import expressions as X
from shortfall.operators.joins import keyed_join
from shortfall.operators.rollups import assembly_rollups, refresh_touched
from shortfall.sources.messages import URL


def log_order() -> Column:
    """Position of an action in the log: ``(acted_at, action_id)``."""
    return F.struct("acted_at", "action_id")

WORKING, ON_LEAVE, SICK = "Работа", "Отпуск", "Больничный"
STATUS_ACTIONS = {"set_working": WORKING, "set_vacation": ON_LEAVE, "set_sick": SICK}
ACTIVE_ACTIONS = {"activate": True, "deactivate": False}


def admin_log(actions: DataFrame) -> DataFrame:
    """The log with identical repeats removed and a numeric ``target_id``."""
    trimmed = F.regexp_replace(F.col("object_id"), r"^\s+|\s+$", "")
    return actions.dropDuplicates().withColumn("target_id", trimmed.try_cast("bigint"))


def pick(log: DataFrame, model: str | list[str], actions: list[str]) -> DataFrame:
    models = [model] if isinstance(model, str) else model
    return log.filter(F.col("model").isin(models) & F.col("action").isin(actions))


def existing(acts: DataFrame, table: DataFrame) -> DataFrame:
    """Actions whose target names a row of ``table``.

    The named ids are looked up in the table with a size-checked broadcast of
    the (small) id set, so the table itself is scanned but not shuffled.
    """
    targets = acts.select("target_id").filter(F.col("target_id").isNotNull()).distinct()
    found = keyed_join(table.select(F.col("id").alias("target_id")), targets, "target_id")
    return acts.join(found, "target_id", "left_semi")


def last_value(value: Column) -> Column:
    """The value of the last action in ``(acted_at, action_id)`` order."""
    return F.max_by(value, log_order())


# --- product flags and deletes -------------------------------------------------


def product_flag_changes(log: DataFrame, products: DataFrame) -> DataFrame:
    """``(id, black_list)``: the last blacklist/unblacklist of each existing product."""
    acts = existing(pick(log, "product", ["blacklist", "unblacklist"]), products)
    return acts.groupBy(F.col("target_id").alias("id")).agg(
        last_value(F.col("action") == F.lit("blacklist")).alias("_flag"))


def apply_flags(products: DataFrame, flags: DataFrame) -> DataFrame:
    p = keyed_join(products, flags, "id", "left")
    return p.withColumn("black_list", F.coalesce("_flag", "black_list")).drop("_flag")


def set_product_blacklist(products: DataFrame, assemblies: DataFrame, log: DataFrame
                          ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(new products, refreshed roll-ups of touched tasks, per-product result)``."""
    flags = product_flag_changes(log, products)
    new_products = apply_flags(products, flags)
    touched = new_products.join(flags.select("id"), "id", "left_semi")
    rollups = refresh_touched(assemblies, new_products, touched.select("assembly_id"))
    # From the lines alone, as some name a task that isn't stored.
    lines = keyed_join(new_products, touched.select("assembly_id").distinct(), "assembly_id")
    result = touched.select(F.col("id").alias("product_id"), "assembly_id", "black_list").join(
        assembly_rollups(lines), "assembly_id", "left").select(
        "product_id", "assembly_id", "black_list",
        F.coalesce("products_count", F.lit(0).cast("long")).alias("products_count"),
        F.coalesce("total_missing_quantity", F.lit(0).cast("long")).alias("total_missing_quantity"))
    return new_products, rollups, result


def deleted_product_ids(log: DataFrame, products: DataFrame) -> DataFrame:
    acts = existing(pick(log, "product", ["delete"]), products)
    return acts.select(F.col("target_id").alias("id")).distinct()


def delete_products(products: DataFrame, log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(remaining products, per-task result)`` for the log's product deletes."""
    gone = deleted_product_ids(log, products)
    removed = keyed_join(products, gone, "id", "left_semi")
    remaining = keyed_join(products, gone, "id", "left_anti")
    lost = removed.groupBy("assembly_id").agg(F.count(F.lit(1)).alias("deleted_lines"))
    visible = remaining.filter(~F.col("black_list")).join(lost.select("assembly_id"), "assembly_id", "left_semi")
    roll = visible.groupBy("assembly_id").agg(
        F.count(F.lit(1)).alias("products_count"),
        F.sum(X.missing_units()).alias("total_missing_quantity"))
    zero = F.lit(0).cast("long")
    result = lost.join(roll, "assembly_id", "left").select(
        "assembly_id", "deleted_lines",
        F.coalesce("products_count", zero).alias("products_count"),
        F.coalesce("total_missing_quantity", zero).alias("total_missing_quantity"))
    return remaining, result


def delete_cascade_assemblies(assemblies: DataFrame, products: DataFrame, log: DataFrame
                              ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(remaining tasks, remaining lines, per deleted task result)``."""
    gone = existing(pick(log, "assembly", ["delete"]), assemblies).select(
        F.col("target_id").alias("id")).distinct()
    gone_parent = gone.select(F.col("id").alias("assembly_id"))
    removed_lines = (keyed_join(products, gone_parent, "assembly_id", "left_semi")
                     .groupBy("assembly_id").agg(F.count(F.lit(1)).alias("products_removed")))
    deleted = keyed_join(assemblies, gone, "id", "left_semi").select(
        F.col("id").alias("assembly_id"), "order_number", "task_id")
    result = deleted.join(removed_lines, "assembly_id", "left").withColumn(
        "products_removed", F.coalesce("products_removed", F.lit(0).cast("long")))
    return (keyed_join(assemblies, gone, "id", "left_anti"),
            keyed_join(products, gone_parent, "assembly_id", "left_anti"),
            result)


# --- locations and staff keys ----------------------------------------------------


def removed_locations(log: DataFrame, dims: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Ids removed per dimension: direct deletes plus country -> city -> store cascades."""
    def direct(model: str, table: str) -> DataFrame:
        return existing(pick(log, model, ["delete"]), dims[table]).select(
            F.col("target_id").alias("id")).distinct()

    countries = direct("country", "countries")
    cities = direct("city", "cities").unionByName(
        dims["cities"].join(countries.select(F.col("id").alias("country_id")), "country_id", "left_semi")
        .select("id")).distinct()
    stores = direct("store", "stores").unionByName(
        dims["stores"].join(cities.select(F.col("id").alias("city_id")), "city_id", "left_semi")
        .select("id")).distinct()
    return {"countries": countries, "cities": cities, "stores": stores,
            "roles": direct("role", "roles"), "departments": direct("department", "departments")}


STAFF_KEYS = {"countries": "country_id", "cities": "city_id", "stores": "store_id",
              "roles": "role_id", "departments": "department_id"}


def clear_staff_keys(staff: DataFrame, removed: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """``(staff with keys to removed rows set NULL, ids of rows that changed)``."""
    s = staff
    hit_cols = []
    for table, key in STAFF_KEYS.items():
        flag = f"_hit_{key}"
        s = s.join(removed[table].select(F.col("id").alias(key), F.lit(True).alias(flag)), key, "left")
        s = s.withColumn(key, F.when(F.col(flag).isNull(), F.col(key)))
        hit_cols.append(flag)
    changed = F.lit(False)
    for c in hit_cols:
        changed = changed | F.coalesce(F.col(c), F.lit(False))
    s = s.withColumn("_changed", changed)
    new_staff = s.drop(*hit_cols, "_changed").select(*staff.columns)
    return new_staff, s.filter("_changed").select("id")


def delete_users(staff: DataFrame, requests: DataFrame, log: DataFrame
                 ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(remaining staff, requests with cleared user, per deleted user result)``."""
    gone = existing(pick(log, "user", ["delete"]), staff).select(F.col("target_id").alias("id")).distinct()
    theirs = keyed_join(requests, gone.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    cleared = (theirs.dropDuplicates()
               .groupBy(F.col("user_id").alias("id")).agg(F.count(F.lit(1)).alias("requests_cleared")))
    result = (staff.join(gone, "id", "left_semi").select("id", "username")
              .join(cleared, "id", "left")
              .withColumn("requests_cleared", F.coalesce("requests_cleared", F.lit(0).cast("long"))))
    marks = gone.select(F.col("id").alias("user_id"), F.lit(True).alias("_gone"))
    new_requests = (keyed_join(requests, marks, "user_id", "left")
                    .withColumn("user_id", F.when(F.col("_gone").isNull(), F.col("user_id")))
                    .select(*requests.columns))
    return staff.join(gone, "id", "left_anti"), new_requests, result


def bulk_update_staff(staff: DataFrame, log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(new staff, per-user result)`` for activate/deactivate/set-status actions."""
    kinds = list(ACTIVE_ACTIONS) + list(STATUS_ACTIONS)
    acts = existing(pick(log, "user", kinds), staff)
    active = F.when(F.col("action") == "activate", F.lit(True)).when(F.col("action") == "deactivate", F.lit(False))
    status = F.lit(None).cast("string")
    for action, text in STATUS_ACTIONS.items():
        status = F.when(F.col("action") == action, F.lit(text)).otherwise(status)
    is_active_kind = F.col("action").isin(list(ACTIVE_ACTIONS))
    per = acts.groupBy(F.col("target_id").alias("id")).agg(
        F.max_by(active, F.when(is_active_kind, log_order())).alias("_active"),
        F.max_by(status, F.when(~is_active_kind, log_order())).alias("_status"),
        F.count(F.lit(1)).alias("matched_actions"),
    )
    s = staff.join(per, "id", "left")
    new_staff = s.withColumns({
        "is_active": F.coalesce("_active", "is_active"),
        "status_work": F.coalesce("_status", "status_work"),
    })
    result = new_staff.filter(F.col("matched_actions").isNotNull()).select(
        "id", "is_active", "status_work", "updated_at", "matched_actions")
    return new_staff.select(*staff.columns), result


PROFILE_FIELDS = ["photo", "phone_number", "birth_date", "address", "telegram"]
PROFILE_LIMITS = {"phone_number": 15, "telegram": 100}


def valid_patches(staff: DataFrame, log: DataFrame) -> DataFrame:
    """Profile patches that may be made, with the value to set as ``_v``."""
    acts = existing(pick(log, "user", ["patch_profile"]), staff).filter(F.col("field").isin(PROFILE_FIELDS))
    value = F.nullif(F.col("value"), F.lit(""))
    ok = F.lit(True)
    for field, limit in PROFILE_LIMITS.items():
        ok = ok & ~((F.col("field") == field) & (F.length(value) > limit)).eqNullSafe(True)
    valid_date = value.rlike(r"^\d{4}-\d{2}-\d{2}$") & F.try_to_date(value, "yyyy-MM-dd").isNotNull()
    ok = ok & ~((F.col("field") == "birth_date") & value.isNotNull() & ~F.coalesce(valid_date, F.lit(False)))
    return acts.filter(ok).withColumn("_v", value)


def patch_profiles(staff: DataFrame, log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(new staff, per-user result)`` for self-service profile patches."""
    per_field = valid_patches(staff, log).groupBy(F.col("target_id").alias("id")).agg(
        *[F.max_by(F.struct(F.col("_v").alias("v")), F.when(F.col("field") == f, log_order())).alias(f"_p_{f}")
          for f in PROFILE_FIELDS],
        F.max("acted_at").alias("_touched"),
    )
    s = staff.join(per_field, "id", "left")
    updates = {}
    for f in PROFILE_FIELDS:
        new = F.col(f"_p_{f}.v")
        if f == "birth_date":
            new = F.to_date(new, "yyyy-MM-dd")
        updates[f] = F.when(F.col(f"_p_{f}").isNotNull(), new).otherwise(F.col(f))
    updates["updated_at"] = F.coalesce("_touched", "updated_at")
    new_staff = s.withColumns(updates)
    result = new_staff.filter(F.col("_touched").isNotNull()).select("id", *PROFILE_FIELDS, "updated_at")
    return new_staff.select(*staff.columns), result


# --- field edits of tasks and lines -----------------------------------------------

PRODUCT_EDITABLE = {"lm_code": "str", "title": "str", "department_id": "str", "quantity": "int",
                    "collected_quantity": "int", "image_url": "str", "source": "str", "black_list": "bool"}
ASSEMBLY_EDITABLE = {"order_number": "str", "task_id": "str", "status_str": "str",
                     "assembly_zone": "str", "assembler": "str", "timestamp": "ts",
                     "black_list": "bool", "source_system": "str"}
EDITABLE = {"product": PRODUCT_EDITABLE, "assembly": ASSEMBLY_EDITABLE}
# Length and emptiness rules of the ingest: (max length, must be non-empty).
PRODUCT_RULES = {"lm_code": (50, True), "department_id": (10, False), "source": (100, False),
                 "image_url": (500, False)}
ASSEMBLY_RULES = {"order_number": (50, True), "task_id": (100, True), "status_str": (50, True),
                  "assembly_zone": (50, False), "assembler": (255, False), "source_system": (100, True)}
RULES = {"product": PRODUCT_RULES, "assembly": ASSEMBLY_RULES}

# A row's key as (a, b, quantity, collected): task id and SKU of a line, order and task number of a task.
KEY = ["a", "b", "quantity", "collected"]
KEY_PART = {"order_number": 0, "lm_code": 1, "task_id": 1, "quantity": 2, "collected_quantity": 3}

NOT_EDITABLE = "field not editable"


def _breaks_rule(model: str, field: str, value: Column) -> Column:
    """Whether a value breaks its field's own rule on length, emptiness or URL."""
    limit, required = RULES[model][field]
    broken = F.coalesce(F.length(value) > limit, F.lit(False))
    if required:
        broken = broken | value.isNull() | (value == "")
    if field == "image_url":
        broken = broken | F.coalesce((value != "") & ~value.rlike(URL), F.lit(False))
    return broken


def _fault(model: str) -> Column:
    """Why an edit can't apply whatever its row holds, or NULL."""
    field, value = F.col("field"), F.col("value")
    reason = F.when(~F.coalesce(field.isin(list(EDITABLE[model])), F.lit(False)), F.lit(NOT_EDITABLE))
    for name, kind in EDITABLE[model].items():
        if kind != "str":
            reason = reason.when((field == name) & _typed(kind, value).isNull(), F.lit("value does not parse"))
        elif name in RULES[model]:
            reason = reason.when((field == name) & _breaks_rule(model, name, value),
                                 F.lit("length, emptiness or URL rule"))
    return reason


def _standing(table: DataFrame, model: str) -> DataFrame:
    """``model, target_id``, key and the fields that break a rule, of each stored row."""
    none = F.lit(None).cast("int")
    key = ([F.col("assembly_id").cast("string"), F.col("lm_code"), F.col("quantity"), F.col("collected_quantity")]
           if model == "product" else [F.col("order_number"), F.col("task_id"), none, none])
    broken = [F.when(_breaks_rule(model, f, F.col(f)), F.lit(f)) for f in RULES[model]]
    return table.select(F.lit(model).alias("model"), F.col("id").alias("target_id"),
                        *[part.alias(name) for part, name in zip(key, KEY)],
                        F.array_compact(F.array(*broken)).alias("broken"))


def _groups(held: DataFrame) -> DataFrame:
    """``model, target_id, group`` from the slots (``a, b``) that each row may ever hold.

    Rows that may hold the same slot share a group.  Each row takes the smallest
    group around it until none changes, which is at once unless keys are edited.
    """
    row, slot = ["model", "target_id"], ["model", "slot"]
    held = held.distinct().withColumn("group", F.col("target_id")).checkpoint()
    while True:
        by_slot = held.groupBy(*slot).agg(F.min("group").alias("least"))
        by_row = held.join(by_slot, slot).groupBy(*row).agg(F.min("least").alias("least"))
        held = held.join(by_row, row).checkpoint()
        if held.filter("least <> group").isEmpty():
            return held.select(*row, "group").distinct()
        held = held.select(*row, "slot", F.col("least").alias("group"))


def _replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Walk groups one after another, each group's rows before its edits in log order."""
    group, rows, holders = None, {}, {}
    for batch in batches:
        reasons = []
        for r in batch.to_pylist():
            if (r["model"], r["group"]) != group:
                group, rows, holders = (r["model"], r["group"]), {}, {}
            target, reason = r["target_id"], r["fault"]
            if not r["is_edit"]:
                key = tuple(r[part] for part in KEY)
                if target not in rows:
                    rows[target] = key, set(r["broken"])
                    holders.setdefault(key, set()).add(target)
            elif r["is_delete"]:
                key, _ = rows.pop(target)
                holders[key].discard(target)
            elif target not in rows:
                reason = "deleted before"
            elif reason is None:
                old, broken = rows[target]
                new, part = list(old), KEY_PART.get(r["field"])
                if part is not None:
                    new[part] = r["value"] if part < 2 else r["number"]
                new, broken = tuple(new), broken - {r["field"]}
                if broken:
                    reason = "another field breaks its rule"
                elif None not in new[2:] and new[3] > new[2]:
                    reason = "collected above quantity"
                elif holders.get(new, set()) - {target}:
                    reason = "key equals another row's"
                else:
                    holders[old].discard(target)
                    holders.setdefault(new, set()).add(target)
                    rows[target] = new, broken
            reasons.append(reason)
        names = ["model", "target_id", "action_id", "acted_at", "field", "value"]
        found = pa.RecordBatch.from_arrays([*[batch.column(n) for n in names], pa.array(reasons, pa.string())],
                                           [*names, "reason"])
        yield found.filter(pc.and_not(batch.column("is_edit"), pc.fill_null(batch.column("is_delete"), False)))


def edit_outcomes(assemblies: DataFrame, products: DataFrame, log: DataFrame,
                  deletions: DataFrame | None = None) -> DataFrame:
    """Every edit of an existing task or line, marked applied, refused or ignored.

    An edit is judged against its whole row and all other rows as earlier edits
    left them.  Only rows that may ever hold the same key depend on each other,
    so these form a group, and partitions sorted by group are walked in log
    order.  Of rows that no edit names, one for each key stands for all.

    ``deletions`` (``model, target_id, acted_at, action_id``) says when rows are
    deleted: from then on they take no edit and hold no key.
    """
    row = ["model", "target_id"]
    acts = pick(log, ["product", "assembly"], ["edit"]).filter(F.col("target_id").isNotNull())
    edits = acts.select(*row, "action_id", "acted_at", "field", "value",
                        _typed("int", F.col("value")).alias("number"),
                        F.when(F.col("model") == "product", _fault("product")).otherwise(_fault("assembly")).alias("fault"))

    def new_values(*fields: str) -> Column:
        return F.collect_set(F.when(F.col("fault").isNull() & F.col("field").isin(*fields), F.col("value")))

    edited = edits.groupBy(*row).agg(new_values("order_number").alias("new_a"),
                                     new_values("lm_code", "task_id").alias("new_b")).checkpoint()
    stored = _standing(products, "product").unionByName(_standing(assemblies, "assembly"))
    slots = (keyed_join(stored, edited, row, "inner")
             .select(*row, "b", "new_b", F.explode(F.array_union(F.array("a"), "new_a")).alias("a"))
             .select(*row, "a", F.explode(F.array_union(F.array("b"), "new_b")).alias("b"))
             .select(*row, F.struct("a", "b").alias("slot")).checkpoint())
    near = keyed_join(stored.withColumn("slot", F.struct("a", "b")), slots.select("model", "slot").distinct(),
                      ["model", "slot"])
    named = edited.select(*row, F.col("target_id").alias("named"))
    if deletions is None:
        near = near.withColumn("died", F.lit(None).cast("struct<acted_at: timestamp, action_id: long>"))
    else:
        near = near.join(deletions.select(*row, log_order().alias("died")), row, "left")
    # Rows with the same key hold it until the last of them is deleted.
    rows = (near.join(named, row, "left").groupBy("model", *KEY, "named")
            .agg(F.min_by(F.struct("target_id", "broken"), "target_id").alias("r"),
                 F.when(F.count("died") == F.count("*"), F.max("died")).alias("died"))
            .select("model", *KEY, "r.*", "died").checkpoint())
    deaths = rows.filter("died IS NOT NULL").select(*row, "died.*", F.lit(True).alias("is_edit"), F.lit(True).alias("is_delete"))
    groups = _groups(slots.unionByName(rows.select(*row, F.struct("a", "b").alias("slot"))))
    steps = (rows.drop("died").withColumn("is_edit", F.lit(False))
             .unionByName(edits.withColumn("is_edit", F.lit(True)), allowMissingColumns=True)
             .unionByName(deaths, allowMissingColumns=True).join(groups, row))
    n = int(steps.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    walked = (steps.repartition(n, "model", "group")
              .sortWithinPartitions("model", "group", "is_edit", "acted_at", "action_id", "target_id", *KEY)
              .mapInArrow(_replay, "model string, target_id long, action_id long, acted_at timestamp, "
                                   "field string, value string, reason string"))
    status = F.when(F.col("reason").isNull(), "applied").when(F.col("reason") == NOT_EDITABLE, "ignored")
    return walked.withColumn("status", status.otherwise("refused")).checkpoint()


def _typed(kind: str, v: Column) -> Column:
    """The value of an edit in its field's type; NULL where it doesn't parse."""
    v = v if kind == "str" else F.trim(v)
    if kind == "int":
        return F.when(v.rlike(r"^[+-]?\d+$"), v.try_cast("int"))
    if kind == "bool":
        return F.when(F.lower(v).isin("true", "false"), F.lower(v) == "true")
    if kind == "ts":
        return F.when(v.rlike(r"^\d{4}-\d{2}-\d{2}"), v.try_cast("timestamp"))
    return v


def apply_edits(table: DataFrame, outcomes: DataFrame, model: str) -> DataFrame:
    """The table with the last applied value of each edited field and a new ``updated_at``."""
    fields = EDITABLE[model]
    applied = outcomes.filter((F.col("model") == model) & (F.col("status") == "applied"))
    per = applied.groupBy(F.col("target_id").alias("id")).agg(
        *[F.max_by(F.struct(F.col("value").alias("v")), F.when(F.col("field") == f, log_order())).alias(f"_e_{f}")
          for f in fields],
        F.max("acted_at").alias("_touched"),
    )
    t = keyed_join(table, per, "id", "left")
    updates = {f: F.when(F.col(f"_e_{f}").isNotNull(), _typed(k, F.col(f"_e_{f}.v"))).otherwise(F.col(f))
               for f, k in fields.items()}
    updates["updated_at"] = F.coalesce("_touched", "updated_at")
    return t.withColumns(updates).select(*table.columns)


def edit_result(outcomes: DataFrame) -> DataFrame:
    """One row per (model, id, field) with an applied edit: last value, row's last edit time."""
    applied = outcomes.filter(F.col("status") == "applied")
    per_field = applied.groupBy("model", "target_id", "field").agg(last_value(F.col("value")).alias("value"))
    per_row = applied.groupBy("model", "target_id").agg(F.max("acted_at").alias("updated_at"))
    return per_field.join(per_row, ["model", "target_id"]).select(
        "model", F.col("target_id").alias("id"), "field", "value", "updated_at")
