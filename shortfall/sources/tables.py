"""Declared schemas of the stored tables and their scans.

Every table is read with its declared ``StructType``; nothing is inferred.  A
table folder holds one ``<name>.parquet`` per table, which is also how the jobs
write their results, so a job's output folder can be read as the next input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L = T.LongType()
_S = T.StringType()
_I = T.IntegerType()
_B = T.BooleanType()
_TS = T.TimestampType()
_D = T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ASSEMBLIES = _schema(
    ("id", _L), ("order_number", _S), ("task_id", _S), ("status_str", _S),
    ("assembly_zone", _S), ("assembler", _S), ("timestamp", _TS),
    ("source_system", _S), ("black_list", _B), ("created_at", _TS), ("updated_at", _TS),
)

PRODUCTS = _schema(
    ("id", _L), ("assembly_id", _L), ("lm_code", _S), ("department_id", _S),
    ("title", _S), ("image_url", _S), ("quantity", _I), ("collected_quantity", _I),
    ("source", _S), ("black_list", _B), ("created_at", _TS), ("updated_at", _TS),
)

PICKING_MESSAGES = _schema(("seq", _L), ("received_at", _TS), ("body", _S))

PAGE_REQUESTS = _schema(
    ("request_id", _L), ("ts", _TS), ("session_key", _S), ("user_id", _L),
    ("method", _S), ("path", _S), ("full_url", _S), ("x_requested_with", _S),
    ("x_forwarded_for", _S), ("remote_addr", _S), ("referer", _S), ("user_agent", _S),
)

STAFF = _schema(
    ("id", _L), ("username", _S), ("first_name", _S), ("last_name", _S), ("email", _S),
    ("is_active", _B), ("is_staff", _B), ("is_superuser", _B),
    ("date_joined", _TS), ("last_login", _TS),
    ("country_id", _L), ("city_id", _L), ("role_id", _L), ("department_id", _L),
    ("store_id", _L), ("status_work", _S), ("photo", _S), ("phone_number", _S),
    ("birth_date", _D), ("address", _S), ("telegram", _S), ("updated_at", _TS),
    ("last_input_main", _TS),
)

ADMIN_ACTIONS = _schema(
    ("action_id", _L), ("acted_at", _TS), ("actor", _S), ("model", _S),
    ("object_id", _S), ("action", _S), ("field", _S), ("value", _S),
)

COUNTRIES = _schema(("id", _L), ("name", _S))
ROLES = _schema(("id", _L), ("name", _S))
DEPARTMENTS = _schema(("id", _L), ("name", _S))
CITIES = _schema(("id", _L), ("name", _S), ("country_id", _L))
STORES = _schema(("id", _L), ("name", _S), ("city_id", _L), ("address", _S))

# Written page-visit table (the cleaned request log).
PAGE_VISITS = _schema(
    ("request_id", _L), ("session_key", _S), ("user_id", _L), ("url", _S),
    ("full_url", _S), ("ip_address", _S), ("referer", _S), ("user_agent", _S),
    ("method", _S), ("timestamp", _TS),
)

SCHEMAS: dict[str, T.StructType] = {
    "assemblies": ASSEMBLIES,
    "products": PRODUCTS,
    "picking_messages": PICKING_MESSAGES,
    "page_requests": PAGE_REQUESTS,
    "staff": STAFF,
    "admin_actions": ADMIN_ACTIONS,
    "countries": COUNTRIES,
    "cities": CITIES,
    "stores": STORES,
    "roles": ROLES,
    "departments": DEPARTMENTS,
    "page_visits": PAGE_VISITS,
}

# The five fixed-size dimension tables: safe to broadcast.
DIMENSIONS = ("countries", "cities", "stores", "roles", "departments")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table of ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def write_table(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as table ``name`` under ``root`` (a new folder per run)."""
    path = table_path(root, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_written(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read back a table written by :func:`write_table`."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, root).products``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return scan_table(self.spark, self.root, name)

    def dims(self) -> dict[str, DataFrame]:
        return {n: scan_table(self.spark, self.root, n) for n in DIMENSIONS}
