"""What the admin log did: who changed which value, from what to what, and when.

All actions act in log order, each on rows as earlier ones left them.  A delete
is never refused, so when each row ends is known from the log alone, before any
edit is judged: by the first action that deletes it or a row above it.  Edits
are then judged with rows that end (see
:func:`shortfall.operators.admin.edit_outcomes`); all other actions depend on
nothing but whether their row is still there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shortfall.operators.admin import (ACTIVE_ACTIONS, EDITABLE, PROFILE_FIELDS, STAFF_KEYS, STATUS_ACTIONS, existing, log_order, pick,
                                       valid_patches)
from shortfall.operators.joins import keyed_join

# Where each model's rows are stored, and which row above takes them along when it is deleted.
MODELS = {"assembly": ("assemblies", None, None), "product": ("products", "assembly", "assembly_id"),
          "country": ("countries", None, None), "city": ("cities", "country", "country_id"), "store": ("stores", "city", "city_id"),
          "role": ("roles", None, None), "department": ("departments", None, None), "user": ("staff", None, None)}
ROW = ["model", "target_id"]


def deletions(log: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """``model, target_id, acted_at, action_id``: every deleted row with the action that deleted it."""
    found: dict[str, DataFrame] = {}
    for model, (name, parent, key) in MODELS.items():
        acts = existing(pick(log, model, ["delete"]), tables[name]).select("target_id", log_order().alias("at"))
        if parent:
            above = found[parent].select(F.col("target_id").alias(key), "at")
            acts = acts.union(keyed_join(tables[name].select(F.col("id").alias("target_id"), key), above, key, "inner")
                              .select("target_id", "at"))
        found[model] = acts.groupBy("target_id").agg(F.min("at").alias("at")).checkpoint()
    return reduce(DataFrame.union, [rows.select(F.lit(model).alias("model"), "target_id", "at.*") for model, rows in found.items()])


def _as_text(table: DataFrame, name: str) -> Column:
    if table.schema[name].dataType.typeName() == "timestamp":
        return F.date_format(name, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    return F.col(name).cast("string")


def _stored(changed: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """``model, target_id, values``: the stored values of changed rows as text, by field."""
    fields = {"product": list(EDITABLE["product"]), "assembly": list(EDITABLE["assembly"]),
              "user": ["is_active", "status_work", *PROFILE_FIELDS]}
    parts = []
    for model, names in fields.items():
        table = tables[MODELS[model][0]]
        ids = changed.filter(F.col("model") == model).select(F.col("target_id").alias("id"))
        values = F.create_map(*[part for name in names for part in (F.lit(name), _as_text(table, name))])
        parts.append(keyed_join(table, ids, "id").select(F.lit(model).alias("model"), F.col("id").alias("target_id"), values.alias("values")))
    return reduce(DataFrame.union, parts)


def _updates(log: DataFrame, tables: dict[str, DataFrame], outcomes: DataFrame) -> DataFrame:
    """``model, target_id, acted_at, action_id, field, value`` of all actions that set a value, if their row is there."""
    def of(actions: DataFrame, field: Column, value: Column) -> DataFrame:
        return actions.select(*ROW, "acted_at", "action_id", field.alias("field"), value.alias("value"))

    edits = of(outcomes.filter("status = 'applied'"), F.col("field"),
               F.when(F.col("field") == "black_list", F.lower(F.trim("value"))).otherwise(F.col("value")))
    flags = of(existing(pick(log, "product", ["blacklist", "unblacklist"]), tables["products"]), F.lit("black_list"),
               (F.col("action") == "blacklist").cast("string"))
    status = F.create_map(*[F.lit(part) for pair in STATUS_ACTIONS.items() for part in pair])
    bulk = of(existing(pick(log, "user", [*ACTIVE_ACTIONS, *STATUS_ACTIONS]), tables["staff"]),
              F.when(F.col("action").isin(list(ACTIVE_ACTIONS)), "is_active").otherwise("status_work"),
              F.coalesce(status[F.col("action")], (F.col("action") == "activate").cast("string")))
    patches = of(valid_patches(tables["staff"], log), F.col("field"), F.col("_v"))
    return edits.union(flags).union(bulk).union(patches)


def change_history(log: DataFrame, tables: dict[str, DataFrame], gone: DataFrame, outcomes: DataFrame) -> DataFrame:
    """One row per action that took effect, with the value before and after it.

    ``gone`` are the :func:`deletions` and ``outcomes`` the edits judged with
    them.  Deletes have no field and values, but count the rows that they
    removed.
    """
    ends = gone.select(*ROW, log_order().alias("end"))
    updates = (_updates(log, tables, outcomes).join(ends, ROW, "left").filter(F.col("end").isNull() | (log_order() < F.col("end")))
               .drop("end").checkpoint())
    stored = _stored(updates.select(*ROW).distinct(), tables)
    of_field = Window.partitionBy(*ROW, "field").orderBy("acted_at", "action_id")
    before = F.when(F.row_number().over(of_field) == 1, F.col("values")[F.col("field")]).otherwise(F.lag("value").over(of_field))
    set_values = updates.join(stored, ROW).select(
        "action_id", *ROW, "field", before.alias("old_value"), F.col("value").alias("new_value"), F.lit(0).cast("long").alias("removed_rows"))
    none = F.lit(None).cast("string")
    deletes = (gone.groupBy("action_id").agg(F.count(F.lit(1)).alias("removed_rows"))
               .join(log.select("action_id", *ROW), "action_id")
               .select("action_id", *ROW, none.alias("field"), none.alias("old_value"), none.alias("new_value"), "removed_rows"))
    return (set_values.union(deletes).join(log.select("action_id", "acted_at", "actor"), "action_id")
            .select("action_id", "acted_at", "actor", "model", F.col("target_id").alias("id"), "field", "old_value", "new_value",
                    "removed_rows"))


def cleared_keys(staff: DataFrame, gone: DataFrame) -> DataFrame:
    """``id, field, acted_at`` of staff members' references to rows that were deleted."""
    models = {name: model for model, (name, _, _) in MODELS.items()}
    return reduce(DataFrame.union, [
        keyed_join(staff.select("id", F.col(field).alias("target_id")), gone.filter(F.col("model") == models[name]), "target_id", "inner")
        .select("id", F.lit(field).alias("field"), "acted_at") for name, field in STAFF_KEYS.items()])


def changed_rows(history: DataFrame, gone: DataFrame, cleared: DataFrame) -> DataFrame:
    """One row per row that is deleted or not as it was: ``model, id, state, fields, changed_at``."""
    changes = (history.filter("field IS NOT NULL").select("model", "id", "field", "acted_at")
               .union(cleared.select(F.lit("user").alias("model"), "id", "field", "acted_at")))
    ends = gone.select("model", F.col("target_id").alias("id"), F.lit(None).cast("string").alias("field"), "acted_at")
    deleted = F.count_if(F.col("field").isNull()) > 0
    return changes.union(ends).groupBy("model", "id").agg(
        F.when(deleted, "deleted").otherwise("changed").alias("state"),
        F.sort_array(F.collect_set("field")).alias("fields"),
        F.coalesce(F.max(F.when(F.col("field").isNull(), F.col("acted_at"))), F.max("acted_at")).alias("changed_at"))
