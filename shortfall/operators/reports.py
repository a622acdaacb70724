"""The shortage table, its totals and filter lists, the export and the detail view."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortfall.functions import expressions as X
from shortfall.operators.ordering import number_rows, page
from shortfall.operators.scope import Filters, export_assemblies, table_assemblies, with_shortage

NO_ASSEMBLER = "Не указан"
NO_TITLE = "Без названия"
NO_PRODUCTS = "Нет товаров"
DASH = "-"

# Status labels of the detail view.
STATUS_LABELS = {"PARTIALLY_PICKED": "Частично собрано", "PICKED": "Собрано"}


def _shortage_order() -> list[Column]:
    """Newest task first, then order, task and id, then most missing first."""
    return [F.desc("created_at"), F.asc("order_number"), F.asc("task_id"), F.asc("assembly_id"),
            F.desc("missing_quantity"), F.asc("product_id")]


def shortage_lines(assemblies: DataFrame, products: DataFrame, f: Filters) -> DataFrame:
    """One row per visible line (of the department filter, if any) of each task in scope, in no order.

    Tasks in scope without such a line give no row.
    """
    tasks = table_assemblies(assemblies, products, f)
    lines = with_shortage(products.filter(~F.col("black_list")))
    if f.department:
        lines = lines.filter(F.col("department_id") == F.lit(f.department))
    t = tasks.select(F.col("id").alias("assembly_id"), "order_number", "task_id",
                     "assembly_zone", "assembler", "created_at")
    lines = lines.select(F.col("id").alias("product_id"), "assembly_id", "lm_code", "department_id",
                         "title", "quantity", "collected_quantity", "missing_quantity", "is_critical")
    rows = t.join(lines, "assembly_id", "inner")
    return rows.select(
        "created_at", "assembly_id", "product_id", "order_number", "task_id",
        X.or_default("assembly_zone", DASH).alias("assembly_zone"),
        X.or_default("assembler", NO_ASSEMBLER).alias("assembler"),
        X.local_format("created_at", "dd.MM.yyyy", f.tz).alias("created_date"),
        X.local_format("created_at", "HH:mm", f.tz).alias("created_time"),
        X.or_default("lm_code", DASH).alias("lm_code"),
        X.or_default("department_id", DASH).alias("department_id"),
        X.or_default("title", NO_TITLE).alias("title"),
        "quantity", "collected_quantity",
        F.col("missing_quantity").try_cast("int").alias("missing_quantity"),
        "is_critical",
    )


def shortage_rows(assemblies: DataFrame, products: DataFrame, f: Filters) -> DataFrame:
    """:func:`shortage_lines`, numbered in display order."""
    return number_rows(shortage_lines(assemblies, products, f), _shortage_order()).drop("created_at")


def shortage_page(assemblies: DataFrame, products: DataFrame, f: Filters, number: int, size: int) -> DataFrame:
    """The rows of one page of :func:`shortage_rows`."""
    return page(shortage_lines(assemblies, products, f), _shortage_order(), number, size).drop("created_at")


SHORTAGE_COLUMNS = ["row_number", "assembly_id", "product_id", "order_number", "task_id",
                    "assembly_zone", "assembler", "created_date", "created_time", "lm_code",
                    "department_id", "title", "quantity", "collected_quantity",
                    "missing_quantity", "is_critical"]


def table_totals(assemblies: DataFrame, products: DataFrame, f: Filters) -> DataFrame:
    """Rows shown and tasks in scope, counting tasks that show no row."""
    tasks = table_assemblies(assemblies, products, f).select(F.col("id").alias("assembly_id"))
    lines = products.filter(~F.col("black_list"))
    if f.department:
        lines = lines.filter(F.col("department_id") == F.lit(f.department))
    per_task = lines.groupBy("assembly_id").agg(F.count(F.lit(1)).alias("n"))
    joined = tasks.join(per_task, "assembly_id", "left")
    return joined.agg(
        F.coalesce(F.sum("n"), F.lit(0).cast("long")).alias("total_rows"),
        F.count(F.lit(1)).alias("total_assemblies"),
    )


def scoped_assemblers(assemblies: DataFrame, products: DataFrame, f: Filters) -> DataFrame:
    """Distinct picker values of the table scope (NULL, '' and blanks are values)."""
    return table_assemblies(assemblies, products, f).select("assembler").distinct()


def scoped_zones(assemblies: DataFrame, products: DataFrame, f: Filters) -> DataFrame:
    """Distinct zones of the table scope, code-point order, NULL last, ranked."""
    zones = table_assemblies(assemblies, products, f).select("assembly_zone").distinct()
    return number_rows(zones, [F.asc_nulls_last("assembly_zone")], "rank").select(
        F.col("rank").cast("int"), "assembly_zone")


def sorted_values(df: DataFrame, column: str, numeric: bool = False) -> DataFrame:
    """Distinct non-blank values of ``column``, ranked by code point (or as integers first)."""
    values = df.select(column).filter(X.non_blank(column)).distinct()
    if numeric:
        as_int = F.expr(f"try_cast(trim({column}) as bigint)")
        values = values.withColumn("_n", as_int)
        order = [F.asc_nulls_last("_n"), F.asc(column)]
    else:
        order = [F.asc(column)]
    return number_rows(values, order, "rank").select(F.col("rank").cast("int"), column)


# --- export ------------------------------------------------------------------

# Column headers of the export sheet, in sheet order.
EXPORT_HEADERS = ["№", "Номер заказа", "ID задачи", "Зона сборки", "Сборщик", "Дата создания",
                  "Время создания", "LM код", "Отдел", "Название товара", "Не хватает",
                  "Статус", "Количество товаров"]


def export_lines(assemblies: DataFrame, products: DataFrame, f: Filters,
                 export_zone: str = "UTC") -> DataFrame:
    """Rows of the flat export without their numbers: one per line of each task in scope, ignored ones included.

    A task without lines gives one placeholder row.  Each row carries the task's
    line count (ignored lines counted).  Dates and times are printed in
    ``export_zone``.
    """
    tasks = export_assemblies(assemblies, f).select(
        F.col("id").alias("assembly_id"), "order_number", "task_id", "assembly_zone", "assembler",
        "created_at", "timestamp", "status_str")
    lines = with_shortage(products).select(
        "assembly_id", F.col("id").alias("product_id"), "lm_code", "department_id", "title",
        "missing_quantity")
    counts = products.groupBy("assembly_id").agg(F.count(F.lit(1)).alias("line_count"))
    rows = tasks.join(lines, "assembly_id", "left").join(counts, "assembly_id", "left")
    childless = F.col("product_id").isNull()
    return rows.select(
        "timestamp", "assembly_id", "product_id",
        F.col("missing_quantity").alias("_missing"),
        F.col("order_number").alias(EXPORT_HEADERS[1]),
        F.col("task_id").alias(EXPORT_HEADERS[2]),
        X.or_default("assembly_zone", DASH).alias(EXPORT_HEADERS[3]),
        X.or_default("assembler", NO_ASSEMBLER).alias(EXPORT_HEADERS[4]),
        X.local_format("created_at", "dd.MM.yyyy", export_zone).alias(EXPORT_HEADERS[5]),
        X.local_format("created_at", "HH:mm", export_zone).alias(EXPORT_HEADERS[6]),
        F.when(childless, F.lit(DASH)).otherwise(X.or_default("lm_code", DASH)).alias(EXPORT_HEADERS[7]),
        F.when(childless, F.lit(DASH)).otherwise(X.or_default("department_id", DASH)).alias(EXPORT_HEADERS[8]),
        F.when(childless, F.lit(NO_PRODUCTS)).otherwise(X.or_default("title", NO_TITLE)).alias(EXPORT_HEADERS[9]),
        F.coalesce(F.col("missing_quantity"), F.lit(0).cast("long")).alias(EXPORT_HEADERS[10]),
        F.col("status_str").alias(EXPORT_HEADERS[11]),
        F.coalesce(F.col("line_count"), F.lit(0).cast("long")).alias(EXPORT_HEADERS[12]),
    )


def export_rows(assemblies: DataFrame, products: DataFrame, f: Filters,
                export_zone: str = "UTC") -> DataFrame:
    """The flat export: :func:`export_lines`, newest sender time first, a task's rows together, most missing first."""
    order = [F.desc("timestamp"), F.asc("assembly_id"), F.desc_nulls_last("_missing"),
             F.asc_nulls_first("product_id")]
    numbered = number_rows(export_lines(assemblies, products, f, export_zone), order, EXPORT_HEADERS[0])
    return numbered.select(*EXPORT_HEADERS)


def export_column_widths(lines: DataFrame, headers: list[str], cap: int = 50, pad: int = 2) -> DataFrame:
    """Sheet column widths: ``min(max(longest value, header) + pad, cap)`` per column.

    The first header is that of the row numbers.  They aren't needed here: the
    longest is the number of rows.
    """
    number = F.length(F.count(F.lit(1)).cast("string"))
    values = [F.coalesce(F.max(F.length(F.col(f"`{h}`").cast("string"))), F.lit(0)) for h in headers[1:]]
    longest = lines.agg(*[width.alias(f"c{i}") for i, width in enumerate([number, *values])])
    stacked = longest.select(F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(h).alias("column_name"), F.col(f"c{i}").alias("longest"))
        for i, h in enumerate(headers)
    ])).alias("s")).select("s.*")
    return stacked.select(
        F.col("position").cast("int"), "column_name",
        F.least(F.greatest(F.col("longest"), F.length("column_name")) + pad, F.lit(cap)).cast("int").alias("width"),
    )


def write_export(rows: DataFrame, folder: str, stamp: str, fmt: str = "csv") -> str:
    """Write the export under a name stamped ``yyyyMMdd_HHmmss``; returns the path."""
    path = f"{folder.rstrip('/')}/assemblies_export_{stamp}.{fmt}"
    if fmt == "csv":
        rows.write.option("header", True).csv(path)
    else:
        rows.write.parquet(path)
    return path


# --- detail view and labels ----------------------------------------------------


def assembly_detail(assemblies: DataFrame, products: DataFrame) -> DataFrame:
    """Header, visible and critical line counts, missing units and percent picked per task."""
    visible = with_shortage(products.filter(~F.col("black_list")))
    per = visible.groupBy("assembly_id").agg(
        F.count(F.lit(1)).alias("visible_products"),
        F.count_if(F.col("is_critical")).alias("critical_products"),
        F.sum("missing_quantity").alias("total_missing"),
        F.sum(F.col("quantity").cast("long")).alias("q"),
        F.sum(F.col("collected_quantity").cast("long")).alias("c"),
    ).withColumnRenamed("assembly_id", "_aid")
    a = assemblies.join(per, assemblies["id"] == per["_aid"], "left")
    status = F.col("status_str")
    expr = None
    for raw, text in STATUS_LABELS.items():
        expr = (F.when(status == raw, F.lit(text)) if expr is None else expr.when(status == raw, F.lit(text)))
    label = expr.otherwise(status)
    zero = F.lit(0).cast("long")
    return a.select(
        "id", "order_number", "task_id", label.alias("status_label"), "assembly_zone", "assembler",
        "created_at",
        F.coalesce("visible_products", zero).alias("visible_products"),
        F.coalesce("critical_products", zero).alias("critical_products"),
        F.coalesce("total_missing", zero).alias("total_missing"),
        X.safe_rate(F.coalesce("c", zero), F.coalesce("q", zero)).alias("percent_collected"),
    )


NESTED_LINE_FIELDS = ["id", "lm_code", "department_id", "title", "image_url", "quantity",
                      "collected_quantity", "missing_quantity", "source", "is_critical",
                      "created_at", "updated_at"]


def nested_assemblies(assemblies: DataFrame, products: DataFrame) -> DataFrame:
    """One document per task: its fields, short picker name, roll-ups and all its lines.

    Lines (ignored ones included, flag omitted) are ordered most missing first,
    then by id.  A task's lines are gathered per task id - bounded by task size.
    """
    lines = with_shortage(products).select(
        "assembly_id",
        F.struct(F.negative("missing_quantity").alias("_k"), F.col("id").alias("_i"),
                 *[F.col(c).try_cast("int").alias(c) if c == "missing_quantity" else F.col(c)
                   for c in NESTED_LINE_FIELDS]).alias("line"))
    per_task = lines.groupBy("assembly_id").agg(F.array_sort(F.collect_list("line")).alias("_lines"))
    visible = with_shortage(products.filter(~F.col("black_list"))).groupBy("assembly_id").agg(
        F.count(F.lit(1)).alias("products_count"), F.sum("missing_quantity").alias("total_missing_quantity"))
    a = (assemblies.join(per_task.withColumnRenamed("assembly_id", "id"), "id", "left")
         .join(visible.withColumnRenamed("assembly_id", "id"), "id", "left"))
    drop_key = F.transform(F.coalesce("_lines", F.array()), lambda x: x.dropFields("_k", "_i"))
    zero = F.lit(0).cast("long")
    return a.select(
        "id", "order_number", "task_id", "status_str", "assembly_zone", "assembler",
        X.assembler_short("assembler").alias("assembler_short"), "timestamp", "source_system",
        F.coalesce("products_count", zero).alias("products_count"),
        F.coalesce("total_missing_quantity", zero).alias("total_missing_quantity"),
        "created_at", "updated_at", drop_key.alias("products"))


def record_labels(assemblies: DataFrame, products: DataFrame) -> DataFrame:
    """Display labels of tasks and lines; a line carries its parent's order number."""
    a = assemblies.select(
        F.lit("assembly").alias("kind"), "id",
        F.concat(X.label_part("order_number"), F.lit(" - "), X.label_part("task_id"), F.lit(" ("),
                 X.label_part("assembler"), F.lit(")")).alias("label"),
        F.lit(None).cast("string").alias("parent_order"),
        F.lit(None).cast("string").alias("title_preview"),
    )
    parents = assemblies.select(F.col("id").alias("_pid"), F.col("order_number").alias("parent_order"))
    p = products.join(parents, products["assembly_id"] == parents["_pid"], "left").select(
        F.lit("product").alias("kind"), "id",
        F.concat(X.label_part("lm_code"), F.lit(" - "), X.label_part("title")).alias("label"),
        "parent_order",
        X.preview("title", 50, "...").alias("title_preview"),
    )
    return a.unionByName(p)


def product_thumbnails(products: DataFrame, cdn_host: str = X.CDN_HOST) -> DataFrame:
    return products.select("id", X.thumbnail_url("image_url", cdn_host).alias("thumbnail_url"))


def line_severity(products: DataFrame) -> DataFrame:
    m = X.missing_units()
    return products.select("id", m.try_cast("int").alias("missing_quantity"),
                           X.line_severity(m).alias("severity"))


def derive_shortage(products: DataFrame) -> DataFrame:
    m = X.missing_units()
    return products.select("id", m.try_cast("int").alias("missing_quantity"),
                           X.is_critical(m).alias("is_critical"))


def products_in_scope_columns(lines: DataFrame) -> DataFrame:
    return lines.select(
        "id", "assembly_id", "order_number", "assembler", "parent_created_at", "lm_code",
        "department_id", "title", "quantity", "collected_quantity",
        F.col("missing_quantity").try_cast("int").alias("missing_quantity"), "is_critical", "black_list")

