"""Table maintenance jobs: duplicate reports, clean-up, admin log replay, staff changes.

Jobs that change tables write the new tables into a fresh run folder under the
cluster's checkpoint directory (or ``out_dir``) and return their result read
back from what was written, so lineage is cut and a lost executor cannot
recompute a different answer.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortfall.operators import admin as AD
from shortfall.operators import history as H
from shortfall.operators import maintain as M
from shortfall.operators import pickers
from shortfall.operators import staff as ST
from shortfall.operators.audit import broken_rules
from shortfall.operators.joins import keyed_join
from shortfall.operators.rollups import refresh_assembly_metrics, refresh_touched
from shortfall.session import checkpoint_dir, prepare, work_dir
from shortfall.sources.tables import DIMENSIONS, Tables, read_written, scan_table, write_table


def _tables(spark: SparkSession, root: str) -> Tables:
    prepare(spark)
    return Tables(spark, root)


def _out(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir or work_dir(spark, job)


def _write(spark: SparkSession, out: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    for name, df in tables.items():
        write_table(df, out, name)
    return {name: read_written(spark, out, name) for name in tables}


def duplicate_assemblies(spark: SparkSession, root: str) -> DataFrame:
    """Task keys held by more than one row, with their ids."""
    return M.duplicate_keys(_tables(spark, root).assemblies, M.ASSEMBLY_KEY)


def duplicate_products(spark: SparkSession, root: str) -> DataFrame:
    """Line keys held by more than one row, with their ids."""
    return M.duplicate_keys(_tables(spark, root).products, M.PRODUCT_KEY)


def audit_stored_rows(spark: SparkSession, root: str) -> DataFrame:
    """Tasks and lines that break the rules under which rows are saved, with the rule."""
    t = _tables(spark, root)
    return broken_rules(t.assemblies, t.products)


def unify_assemblers(spark: SparkSession, root: str) -> DataFrame:
    """One name for each picker across its spellings, with the tasks of both."""
    return pickers.unify_assemblers(_tables(spark, root).assemblies)


def dedup_assemblies(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Keep the latest row per task key; drop the others with their lines; fresh roll-ups."""
    t = _tables(spark, root)
    kept, dropped = M.dedup(t.assemblies, M.ASSEMBLY_KEY)
    products = M.drop_children(t.products, dropped)
    w = _write(spark, _out(spark, "dedup_assemblies", out_dir), {"assemblies": kept, "products": products})
    roll = refresh_assembly_metrics(w["assemblies"], w["products"])
    return w["assemblies"].select("id", "order_number", "task_id").join(
        roll.withColumnRenamed("assembly_id", "id"), "id")


def dedup_products(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Keep the latest row per line key and refresh the touched tasks' roll-ups."""
    t = _tables(spark, root)
    kept, dropped = M.dedup(t.products, M.PRODUCT_KEY)
    out = _out(spark, "dedup_products", out_dir)
    w = _write(spark, out, {"products": kept})
    touched = t.products.join(dropped, "id", "left_semi").select("assembly_id")
    _write(spark, out, {"assembly_rollups": refresh_touched(t.assemblies, w["products"], touched)})
    return w["products"].select("id", *M.PRODUCT_KEY)


def set_product_blacklist(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Apply the admin log's ignore flags to lines; write lines and refreshed roll-ups."""
    t = _tables(spark, root)
    log = AD.admin_log(t.admin_actions)
    products, rollups, result = AD.set_product_blacklist(t.products, t.assemblies, log)
    out = _out(spark, "set_product_blacklist", out_dir)
    _write(spark, out, {"products": products, "assembly_rollups": rollups})
    return _write(spark, out, {"blacklist_result": result})["blacklist_result"]


def delete_products(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Delete the lines the admin log names; write the remaining lines."""
    t = _tables(spark, root)
    remaining, result = AD.delete_products(t.products, AD.admin_log(t.admin_actions))
    out = _out(spark, "delete_products", out_dir)
    _write(spark, out, {"products": remaining})
    return _write(spark, out, {"delete_result": result})["delete_result"]


def delete_cascade_assemblies(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Delete the tasks the admin log names with all their lines."""
    t = _tables(spark, root)
    a, p, result = AD.delete_cascade_assemblies(t.assemblies, t.products, AD.admin_log(t.admin_actions))
    out = _out(spark, "delete_cascade_assemblies", out_dir)
    _write(spark, out, {"assemblies": a, "products": p})
    return _write(spark, out, {"delete_result": result})["delete_result"]


def delete_cascade_locations(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Delete countries, cities and stores the admin log names, with cascades."""
    t = _tables(spark, root)
    dims = t.dims()
    removed = AD.removed_locations(AD.admin_log(t.admin_actions), dims)
    result = None
    remaining = {}
    for table, kind in (("countries", "country"), ("cities", "city"), ("stores", "store")):
        rows = dims[table].join(removed[table], "id", "left_semi").select(F.lit(kind).alias("kind"), "id", "name")
        result = rows if result is None else result.unionByName(rows)
        remaining[table] = dims[table].join(removed[table], "id", "left_anti")
    out = _out(spark, "delete_cascade_locations", out_dir)
    _write(spark, out, remaining)
    return _write(spark, out, {"delete_result": result})["delete_result"]


def delete_set_null_staff(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Clear staff keys that point at dimension rows the admin log deletes."""
    t = _tables(spark, root)
    removed = AD.removed_locations(AD.admin_log(t.admin_actions), t.dims())
    staff, changed = AD.clear_staff_keys(t.staff, removed)
    w = _write(spark, _out(spark, "delete_set_null_staff", out_dir), {"staff": staff})
    return w["staff"].join(changed, "id", "left_semi").select(
        "id", "country_id", "city_id", "store_id", "role_id", "department_id")


def delete_staff_users(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Delete staff the admin log names; clear their user on logged requests."""
    t = _tables(spark, root)
    staff, requests, result = AD.delete_users(t.staff, t.page_requests, AD.admin_log(t.admin_actions))
    out = _out(spark, "delete_staff_users", out_dir)
    _write(spark, out, {"staff": staff, "page_requests": requests})
    return _write(spark, out, {"delete_result": result})["delete_result"]


def bulk_update_staff(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Apply the admin log's activate, deactivate and status actions to staff."""
    t = _tables(spark, root)
    staff, result = AD.bulk_update_staff(t.staff, AD.admin_log(t.admin_actions))
    out = _out(spark, "bulk_update_staff", out_dir)
    _write(spark, out, {"staff": staff})
    return _write(spark, out, {"bulk_result": result})["bulk_result"]


def patch_profiles(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Apply valid self-service profile patches to staff."""
    t = _tables(spark, root)
    staff, result = AD.patch_profiles(t.staff, AD.admin_log(t.admin_actions))
    out = _out(spark, "patch_profiles", out_dir)
    _write(spark, out, {"staff": staff})
    return _write(spark, out, {"patch_result": result})["patch_result"]


def edit_records(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Apply admin field edits; write both tables, fresh roll-ups and the refused edits."""
    t = _tables(spark, root)
    outcomes = AD.edit_outcomes(t.assemblies, t.products, AD.admin_log(t.admin_actions))
    assemblies = AD.apply_edits(t.assemblies, outcomes, "assembly")
    products = AD.apply_edits(t.products, outcomes, "product")
    out = _out(spark, "edit_records", out_dir)
    w = _write(spark, out, {"assemblies": assemblies, "products": products,
                            "refused_edits": outcomes.filter(F.col("status") != "applied")})
    touched = (outcomes.filter((F.col("model") == "product") & (F.col("status") == "applied"))
               .select(F.col("target_id").alias("id")).join(w["products"], "id").select("assembly_id"))
    _write(spark, out, {"assembly_rollups": refresh_touched(w["assemblies"], w["products"], touched)})
    return _write(spark, out, {"edit_result": AD.edit_result(outcomes)})["edit_result"]


def _replayed(spark: SparkSession, root: str) -> tuple[dict[str, DataFrame], DataFrame, DataFrame, DataFrame]:
    """``(stored tables, log, deletions, outcomes of edits)`` of the whole admin log."""
    t = _tables(spark, root)
    checkpoint_dir(spark)
    log = AD.admin_log(t.admin_actions)
    tables = {name: getattr(t, name) for name, _, _ in H.MODELS.values()}
    gone = H.deletions(log, tables)
    return tables, log, gone, AD.edit_outcomes(t.assemblies, t.products, log, gone)


def change_history(spark: SparkSession, root: str) -> DataFrame:
    """Every admin action that took effect, with the value before and after it."""
    tables, log, gone, outcomes = _replayed(spark, root)
    return H.change_history(log, tables, gone, outcomes)


def apply_admin_actions(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Replay the admin log in order; write all tables as it leaves them and return the rows that changed.

    Also written are the ``change_history`` and fresh roll-ups of tasks.  Logged
    requests of deleted staff lose their user; these are not among the rows returned.
    """
    tables, log, gone, outcomes = _replayed(spark, root)
    out = _out(spark, "apply_admin_actions", out_dir)
    history = _write(spark, out, {"change_history": H.change_history(log, tables, gone, outcomes)})["change_history"]

    def left(table: DataFrame, model: str) -> DataFrame:
        return keyed_join(table, gone.filter(F.col("model") == model).select(F.col("target_id").alias("id")), "id", "left_anti")

    flags = (history.filter("model = 'product' AND field = 'black_list'").groupBy("id")
             .agg(AD.last_value(F.col("new_value") == "true").alias("_flag")))
    staff, _ = AD.bulk_update_staff(tables["staff"], log)
    staff, _ = AD.patch_profiles(staff, log)
    removed = {name: gone.filter(F.col("model") == model).select(F.col("target_id").alias("id")) for model, (name, _, _) in H.MODELS.items()}
    staff, _ = AD.clear_staff_keys(staff, removed)
    staff, requests, _ = AD.delete_users(staff, scan_table(spark, root, "page_requests"), log)
    new = {"assemblies": left(AD.apply_edits(tables["assemblies"], outcomes, "assembly"), "assembly"),
           "products": left(AD.apply_flags(AD.apply_edits(tables["products"], outcomes, "product"), flags), "product"),
           "staff": staff, "page_requests": requests,
           **{name: left(tables[name], model) for model, (name, _, _) in H.MODELS.items() if name in DIMENSIONS}}
    w = _write(spark, out, new)
    changed = H.changed_rows(history, gone, H.cleared_keys(tables["staff"], gone))
    return _write(spark, out, {"assembly_rollups": refresh_assembly_metrics(w["assemblies"], w["products"]),
                               "changed_rows": changed})["changed_rows"]


# --- staff and dimensions -----------------------------------------------------------

FACET_AS_OF = datetime(2025, 12, 31, 12, 0, tzinfo=timezone.utc)
PRESENCE_AS_OF = datetime(2026, 1, 1, 0, 0, tzinfo=timezone.utc)


def staff_directory(spark: SparkSession, root: str) -> DataFrame:
    """Staff with resolved dimension names and display labels."""
    t = _tables(spark, root)
    return ST.staff_directory(t.staff, t.dims())


def staff_listing(spark: SparkSession, root: str) -> DataFrame:
    """Staff ranked by last name, first name and id."""
    return ST.staff_listing(_tables(spark, root).staff)


def staff_facets(spark: SparkSession, root: str, as_of: datetime = FACET_AS_OF) -> DataFrame:
    """Working, active staff who joined in the calendar year of the reference time."""
    start, end = ST.year_bounds(as_of)
    return ST.staff_facets(_tables(spark, root).staff, ST.WORKING, True, start, end)


def staff_presence(spark: SparkSession, root: str, as_of: datetime = PRESENCE_AS_OF) -> DataFrame:
    """How to reach each staff member, whether away, minutes since last activity."""
    return ST.staff_presence(_tables(spark, root).staff, as_of)


def dimension_counts(spark: SparkSession, root: str) -> DataFrame:
    """Children and users per dimension row."""
    t = _tables(spark, root)
    return ST.dimension_counts(t.dims(), t.staff)


def location_labels(spark: SparkSession, root: str) -> DataFrame:
    """Listing labels of cities and stores with their parents."""
    t = _tables(spark, root)
    return ST.location_labels(t.cities, t.countries, t.stores)


def touch_last_activity(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Set each staff member's last activity from the request log; write staff."""
    t = _tables(spark, root)
    staff = ST.touch_last_activity(t.staff, t.page_requests)
    w = _write(spark, _out(spark, "touch_last_activity", out_dir), {"staff": staff})
    return w["staff"].select("id", "last_input_main")


def search_assemblies(spark: SparkSession, root: str, text: str = '70000001 "анна сев"') -> DataFrame:
    """Admin search over tasks by order, task id and picker."""
    return ST.search_assemblies(_tables(spark, root).assemblies, text)


def search_products(spark: SparkSession, root: str, text: str = 'ламинат "8 мм"') -> DataFrame:
    """Admin search over lines by SKU, title and parent order."""
    t = _tables(spark, root)
    return ST.search_products(t.products, t.assemblies, text)


def search_staff(spark: SparkSession, root: str, text: str = "анна +7000") -> DataFrame:
    """Admin search over staff by names, login, e-mail, phone and handle."""
    return ST.search_staff(_tables(spark, root).staff, text)


def search_locations(spark: SparkSession, root: str, text: str = "ново ск") -> DataFrame:
    """Admin search over the location and organisation dimensions."""
    return ST.search_locations(_tables(spark, root).dims(), text)


def dimension_listing(spark: SparkSession, root: str) -> DataFrame:
    """Countries, cities, stores, roles and departments, each in its listing order."""
    return ST.dimension_listing(_tables(spark, root).dims())


def staff_admin_listing(spark: SparkSession, root: str) -> DataFrame:
    """Staff, newest joined first, with the names of role, department, store, city and country."""
    t = _tables(spark, root)
    return ST.staff_admin_listing(t.staff, t.dims())
