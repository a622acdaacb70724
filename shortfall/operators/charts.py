"""Chart data of the statistics page, and the charts as aligned label/series arrays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortfall.functions import expressions as X
from shortfall.operators.ordering import top_k
from shortfall.operators.scope import with_shortage
from shortfall.session import REPORT_ZONE

NO_ASSEMBLER = "Не указан"
DEPARTMENT_PREFIX = "Отдел "

# Series names shown by the charting client.
SERIES_ASSEMBLIES = "Количество сборок"
SERIES_AVG_PRODUCTS = "Среднее кол-во товаров"
SERIES_PRODUCTS = "Количество товаров"
SERIES_MISSING = "Недостающее количество"


def chart_daily_assemblies(tasks: DataFrame, tz: str = REPORT_ZONE) -> DataFrame:
    return (tasks.groupBy(X.local_date("created_at", tz).alias("date"))
            .agg(F.count(F.lit(1)).alias("count"))
            .select("date", F.date_format("date", "dd.MM").alias("label"), "count"))


def chart_assembler_performance(tasks_with_rollups: DataFrame, k: int = 10) -> DataFrame:
    agg = tasks_with_rollups.groupBy("assembler").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("products_count").alias("avg_products"),
        F.avg("total_missing_quantity").alias("avg_missing"),
    )
    best = top_k(agg, [F.desc("count"), F.asc_nulls_first("assembler")], k)
    return best.select("rank", "assembler", X.or_default("assembler", NO_ASSEMBLER).alias("label"),
                       "count", "avg_products", "avg_missing")


def chart_department_distribution(products: DataFrame, k: int = 10) -> DataFrame:
    agg = with_shortage(products).groupBy("department_id").agg(
        F.count(F.lit(1)).alias("count"),
        F.sum("missing_quantity").alias("total_missing"),
    )
    best = top_k(agg, [F.desc("count"), F.asc_nulls_first("department_id")], k)
    return best.select("rank", "department_id",
                       F.concat(F.lit(DEPARTMENT_PREFIX), X.label_part("department_id")).alias("label"),
                       "count", "total_missing")


def chart_missing_trend(tasks_with_rollups: DataFrame, tz: str = REPORT_ZONE) -> DataFrame:
    return (tasks_with_rollups.groupBy(X.local_date("created_at", tz).alias("date"))
            .agg(F.sum("total_missing_quantity").alias("total_missing"),
                 F.sum("products_count").alias("total_products"))
            .select("date", F.date_format("date", "dd.MM").alias("label"), "total_missing",
                    "total_products"))


def _series_row(df: DataFrame, kind: str, order: str, series: list[tuple[str, str]]) -> DataFrame:
    """One chart as ``(kind, labels[], series[{label, data[]}])``.

    The chart frames are small (top-k rows, or one row per calendar day), so a
    single sorted ``collect_list`` keeps labels and values aligned.
    """
    entry = F.struct(
        F.col(order).alias("k"), F.col("label").alias("label"),
        *[F.col(c).cast("double").alias(f"v{i}") for i, (_, c) in enumerate(series)],
    )
    collected = df.agg(F.array_sort(F.collect_list(entry)).alias("es"))

    def data(i: int) -> Column:
        return F.transform("es", lambda e: e[f"v{i}"])

    return collected.select(
        F.lit(kind).alias("kind"),
        F.transform("es", lambda e: e["label"]).alias("labels"),
        F.array(*[F.struct(F.lit(name).alias("label"), data(i).alias("data"))
                  for i, (name, _) in enumerate(series)]).alias("series"),
    )


def chart_series(daily: DataFrame, performance: DataFrame, departments: DataFrame,
                 trend: DataFrame) -> DataFrame:
    return (_series_row(daily, "daily_assemblies", "date", [(SERIES_ASSEMBLIES, "count")])
            .unionByName(_series_row(performance, "assembler_performance", "rank",
                                     [(SERIES_ASSEMBLIES, "count"), (SERIES_AVG_PRODUCTS, "avg_products")]))
            .unionByName(_series_row(departments, "department_distribution", "rank",
                                     [(SERIES_PRODUCTS, "count")]))
            .unionByName(_series_row(trend, "missing_quantity_trend", "date",
                                     [(SERIES_MISSING, "total_missing"), (SERIES_PRODUCTS, "total_products")])))
