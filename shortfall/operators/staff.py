"""Staff directory, dimension listings and admin searches.

The five dimension tables (countries, cities, stores, roles, departments) are
fixed-size; Spark's planner broadcasts them on its own size check
(``autoBroadcastJoinThreshold``) and falls back to a shuffle join otherwise.
Staff counts are aggregated per key first, then joined, so a dimension row with
many users never multiplies rows.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shortfall.functions import expressions as X
from shortfall.operators.ordering import number_rows
from shortfall.session import REPORT_ZONE

WORKING = "Работа"


def _names(dim: DataFrame, key: str, name: str) -> DataFrame:
    return dim.select(F.col("id").alias(key), F.col("name").alias(name))


def staff_directory(staff: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Each user with resolved dimension names and display labels."""
    s = (staff
         .join(_names(dims["countries"], "country_id", "country"), "country_id", "left")
         .join(_names(dims["cities"], "city_id", "city"), "city_id", "left")
         .join(_names(dims["roles"], "role_id", "role"), "role_id", "left")
         .join(_names(dims["departments"], "department_id", "department"), "department_id", "left")
         .join(_names(dims["stores"], "store_id", "store"), "store_id", "left"))
    return s.select(
        "id", "username", X.display_name().alias("display_name"),
        "country", "city", "role", "department", "store",
        X.location_label("city", "country").alias("location_label"),
        X.work_label("role", "department", "store").alias("work_label"),
        "status_work", "is_active",
    )


def staff_listing(staff: DataFrame) -> DataFrame:
    """All staff by last name, first name, id; ranked from 1."""
    order = [F.asc("last_name"), F.asc("first_name"), F.asc("id")]
    return number_rows(staff.select("id", "username", "last_name", "first_name"), order, "rank").select(
        "rank", "id", "username", "last_name", "first_name")


def year_bounds(as_of: datetime, tz: str = REPORT_ZONE) -> tuple[datetime, datetime]:
    """UTC instants of the local calendar year holding ``as_of``."""
    return date_preset_bounds("this_year", as_of, tz)


DATE_PRESETS = ("today", "past_7_days", "this_month", "this_year")


def date_preset_bounds(preset: str, as_of: datetime, tz: str = REPORT_ZONE) -> tuple[datetime, datetime]:
    """``[start, end)`` of a listing date preset, in local time of ``tz``.

    today: the local day of ``as_of``; past_7_days: seven days before today up
    to the end of today; this_month and this_year: the calendar month or year.
    """
    zone = ZoneInfo(tz)
    local = as_of.astimezone(zone)
    today = datetime(local.year, local.month, local.day, tzinfo=zone)
    tomorrow = (today + timedelta(days=1)).replace(tzinfo=zone)
    if preset == "today":
        return today, tomorrow
    if preset == "past_7_days":
        return (today - timedelta(days=7)).replace(tzinfo=zone), tomorrow
    if preset == "this_month":
        nxt = datetime(local.year + (local.month == 12), local.month % 12 + 1, 1, tzinfo=zone)
        return datetime(local.year, local.month, 1, tzinfo=zone), nxt
    if preset == "this_year":
        return datetime(local.year, 1, 1, tzinfo=zone), datetime(local.year + 1, 1, 1, tzinfo=zone)
    raise ValueError(f"unknown date preset {preset!r}")


def dimension_listing(dims: dict[str, DataFrame]) -> DataFrame:
    """All dimensions in listing order: by name; cities by country, stores by city, then name.

    The dimensions have a fixed size, so a window per kind is small.
    """
    kinds = {"countries": ("country", None), "cities": ("city", "country_id"), "stores": ("store", "city_id"),
             "roles": ("role", None), "departments": ("department", None)}
    rows = [dims[table].select(F.lit(kind).alias("kind"), "id", "name",
                               (F.col(parent) if parent else F.lit(None)).cast("long").alias("parent_id"))
            for table, (kind, parent) in kinds.items()]
    order = Window.partitionBy("kind").orderBy(F.asc_nulls_last("parent_id"), "name", F.desc("id"))
    return reduce(DataFrame.unionByName, rows).select(
        "kind", F.row_number().over(order).cast("long").alias("rank"), "id", "name", "parent_id")


def staff_admin_listing(staff: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """All staff, newest joined first, with the names of what they belong to."""
    cities = city_labels(dims["cities"], dims["countries"]).select(F.col("id").alias("city_id"), F.col("label").alias("city"))
    named = staff.join(cities, "city_id", "left")
    for table, key in (("countries", "country"), ("roles", "role"), ("departments", "department"), ("stores", "store")):
        named = named.join(_names(dims[table], f"{key}_id", key), f"{key}_id", "left")
    shown = named.select("id", "username", X.display_name().alias("display_name"), "email", "role", "department", "store",
                         "status_work", "city", "country", "is_active", "is_staff", "date_joined")
    return number_rows(shown, [F.desc("date_joined"), F.desc("id")], "rank").select("rank", *shown.drop("date_joined").columns)


def filter_facets(df: DataFrame, selections: dict, date_column: str | None = None,
                  preset: str | None = None, as_of: datetime | None = None, tz: str = REPORT_ZONE) -> DataFrame:
    """Listing facets: each selected column equals its value (``None`` selects NULL),
    plus an optional date preset on ``date_column``; facets combine with AND."""
    cond = F.lit(True)
    for column, value in selections.items():
        cond = cond & (F.col(column).isNull() if value is None else F.col(column).eqNullSafe(F.lit(value)))
    if date_column and preset:
        start, end = date_preset_bounds(preset, as_of or datetime.now().astimezone(), tz)
        cond = cond & (F.col(date_column) >= F.lit(start)) & (F.col(date_column) < F.lit(end))
    return df.filter(cond)


def staff_facets(staff: DataFrame, status_work: str | None, is_active: bool | None,
                 joined_from: datetime | None, joined_to: datetime | None) -> DataFrame:
    """Facet filter: status, active flag, and a ``[from, to)`` range of ``date_joined``."""
    cond = F.lit(True)
    if status_work is not None:
        cond = cond & (F.col("status_work") == F.lit(status_work))
    if is_active is not None:
        cond = cond & (F.col("is_active") == F.lit(is_active))
    if joined_from is not None:
        cond = cond & (F.col("date_joined") >= F.lit(joined_from))
    if joined_to is not None:
        cond = cond & (F.col("date_joined") < F.lit(joined_to))
    return staff.filter(cond).select("id", "username", "date_joined")


def staff_presence(staff: DataFrame, as_of: datetime) -> DataFrame:
    """How to reach each user, whether they are away, minutes since last activity."""
    phone, handle = F.col("phone_number"), F.col("telegram")
    contact = (F.when(X.non_blank(phone), phone)
               .when(X.non_blank(handle), F.concat(F.lit("@"), handle)))
    status = F.col("status_work")
    minutes = F.floor((F.lit(int(as_of.timestamp() * 1_000_000)) - F.unix_micros("last_input_main"))
                      / F.lit(60_000_000)).cast("long")
    return staff.select(
        "id", contact.alias("contact"),
        (X.non_blank(status) & (status != F.lit(WORKING))).alias("away"),
        "status_work", minutes.alias("minutes_since_activity"),
    )


def _count_by(staff: DataFrame, key: str) -> DataFrame:
    return (staff.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias("id"))
            .agg(F.count(F.lit(1)).alias("users")))


def dimension_counts(dims: dict[str, DataFrame], staff: DataFrame) -> DataFrame:
    """Children and users per dimension row; zero counts kept, counts independent."""
    zero = F.lit(0).cast("long")
    cities_per_country = (dims["cities"].groupBy(F.col("country_id").alias("id"))
                          .agg(F.count(F.lit(1)).alias("children")))
    stores_per_city = (dims["stores"].filter(F.col("city_id").isNotNull())
                       .groupBy(F.col("city_id").alias("id")).agg(F.count(F.lit(1)).alias("children")))

    def part(kind: str, table: str, key: str, children: DataFrame | None) -> DataFrame:
        d = dims[table].select("id", "name").join(_count_by(staff, key), "id", "left")
        if children is not None:
            d = d.join(children, "id", "left").withColumn("children", F.coalesce("children", zero))
        else:
            d = d.withColumn("children", F.lit(None).cast("long"))
        return d.select(F.lit(kind).alias("kind"), "id", "name", "children",
                        F.coalesce("users", zero).alias("users"))

    return (part("country", "countries", "country_id", cities_per_country)
            .unionByName(part("city", "cities", "city_id", stores_per_city))
            .unionByName(part("store", "stores", "store_id", None))
            .unionByName(part("role", "roles", "role_id", None))
            .unionByName(part("department", "departments", "department_id", None)))


def city_labels(cities: DataFrame, countries: DataFrame) -> DataFrame:
    """``name (country)`` per city, with its country's name."""
    c = cities.join(_names(countries, "country_id", "country"), "country_id", "left")
    return c.select("id", "name", F.concat("name", F.lit(" ("), "country", F.lit(")")).alias("label"),
                    "country")


def location_labels(cities: DataFrame, countries: DataFrame, stores: DataFrame) -> DataFrame:
    labels = city_labels(cities, countries)
    city_rows = labels.select(F.lit("city").alias("kind"), "id", "label",
                              F.col("country").alias("parent"), "country",
                              F.lit(None).cast("string").alias("address_preview"))
    parents = labels.select(F.col("id").alias("city_id"), F.col("label").alias("parent"), "country")
    addr = F.col("address")
    store_rows = stores.join(parents, "city_id", "left").select(
        F.lit("store").alias("kind"), "id", F.col("name").alias("label"), "parent", "country",
        F.when(addr.isNull() | (addr == ""), F.lit("-")).otherwise(X.preview(addr, 50, "...")).alias("address_preview"),
    )
    return city_rows.unionByName(store_rows)


def touch_last_activity(staff: DataFrame, requests: DataFrame) -> DataFrame:
    """``last_input_main`` = latest request time of each user; others keep theirs."""
    latest = (requests.filter(F.col("user_id").isNotNull()).groupBy(F.col("user_id").alias("id"))
              .agg(F.max("ts").alias("_latest")))
    s = staff.join(latest, "id", "left")
    return s.withColumn("last_input_main", F.coalesce("_latest", "last_input_main")).drop("_latest")


# --- admin searches -----------------------------------------------------------


def search_assemblies(assemblies: DataFrame, text: str) -> DataFrame:
    cols = ["order_number", "task_id", "assembler"]
    return assemblies.filter(X.matches_all_terms(cols, text)).select("id", *cols)


def search_products(products: DataFrame, assemblies: DataFrame, text: str) -> DataFrame:
    parents = assemblies.select(F.col("id").alias("_pid"), "order_number")
    p = products.join(parents, products["assembly_id"] == parents["_pid"], "left")
    return p.filter(X.matches_all_terms(["lm_code", "title", "order_number"], text)).select(
        "id", "lm_code", "title", "order_number")


def search_staff(staff: DataFrame, text: str) -> DataFrame:
    cols = ["username", "email", "first_name", "last_name", "phone_number", "telegram"]
    return staff.filter(X.matches_all_terms(cols, text)).select("id", "username")


def search_locations(dims: dict[str, DataFrame], text: str) -> DataFrame:
    countries = dims["countries"]
    cities = dims["cities"].join(_names(countries, "country_id", "country_name"), "country_id", "left")
    stores = dims["stores"].join(_names(dims["cities"], "city_id", "city_name"), "city_id", "left")

    def hits(df: DataFrame, kind: str, cols: list[str]) -> DataFrame:
        return df.filter(X.matches_all_terms(cols, text)).select(F.lit(kind).alias("kind"), "id", "name")

    return (hits(countries, "country", ["name"])
            .unionByName(hits(cities, "city", ["name", "country_name"]))
            .unionByName(hits(stores, "store", ["name", "address", "city_name"]))
            .unionByName(hits(dims["roles"], "role", ["name"]))
            .unionByName(hits(dims["departments"], "department", ["name"])))
