"""The statistics page of a period as one document of many lines.

Every line is a JSON object that belongs to a block: the period header first,
then each dashboard block in the order of the page.  As rows, no single value
grows with the number of pickers, departments or days.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortfall.functions import expressions as X
from shortfall.operators import stats as S
from shortfall.operators.ordering import number_rows
from shortfall.operators.rollups import with_rollups
from shortfall.operators.scope import Filters, dashboard_assemblies, lines_in_scope
from shortfall.session import checkpoint_dir


def _block(df: DataFrame, number: int, name: str, weight: Column | str | None, text: str | None) -> DataFrame:
    """A block's rows as JSON, with what puts them in order: ``weight`` first, then ``text``."""
    weight = F.col(weight) if isinstance(weight, str) else F.lit(0) if weight is None else weight
    return df.select(
        F.lit(number).alias("_number"), F.lit(name).alias("block"), weight.cast("double").alias("_weight"),
        (F.lit(None) if text is None else F.col(text)).cast("string").alias("_text"),
        F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("content"))


def statistics_document(assemblies: DataFrame, products: DataFrame, f: Filters) -> DataFrame:
    """``position, block, content`` of the document for the tasks and lines in scope.

    An open end of the period is the first or last local day with a task.  The
    repeated products are those of the period's last day.  Without tasks the
    totals are 0 and the listings have no rows.
    """
    checkpoint_dir(assemblies.sparkSession)
    scoped = dashboard_assemblies(assemblies, products, f)
    # Both are read by several blocks.
    lines = lines_in_scope(products, scoped).drop("image_url", "source", "created_at", "updated_at").checkpoint()
    tasks = with_rollups(scoped, products).drop("status_str", "source_system", "updated_at").checkpoint()

    day = X.local_date("created_at", f.tz)
    period = tasks.agg(
        F.coalesce(F.lit(f.date_from).cast("date"), F.min(day)).alias("period_from"),
        F.coalesce(F.lit(f.date_to).cast("date"), F.max(day)).alias("period_to"))
    last_day = period.first()["period_to"]
    of_day = S.lines_on_day(lines, last_day, f.tz) if last_day else lines.limit(0)

    blocks = [
        ("period", period, None, None),
        ("total_stats", S.total_stats(tasks, lines), None, None),
        ("assembler_stats", S.assembler_stats(tasks), F.negative("assembly_count"), "assembler"),
        ("department_stats", S.department_stats(lines), F.negative("total_missing"), "department_id"),
        ("top_missing_products", S.top_missing_products(lines), "rank", None),
        ("product_frequency", S.product_frequency(lines, tz=f.tz), "rank", None),
        ("repeated_products", S.repeated_products(of_day), F.negative("today_count"), "lm_code"),
        ("repeated_product_details", S.repeated_product_details(of_day, f.tz), None, "lm_code"),
        ("daily_stats", S.daily_stats(tasks, f.tz), None, "date"),
        ("hourly_stats", S.hourly_stats(tasks, f.tz), "hour", None),
        ("daily_trend", S.daily_trend(tasks, f.tz), None, "date"),
        ("critical_total", S.critical_total(lines), None, None),
        ("critical_by_department", S.critical_by_department(lines), F.negative("count"), "department_id"),
        ("critical_by_assembler", S.critical_by_assembler(lines), F.negative("count"), "assembler"),
        ("critical_by_product", S.critical_by_product(lines), "rank", None),
        ("critical_by_time", S.critical_by_time(lines, tz=f.tz), "rank", None),
    ]
    rows = reduce(DataFrame.unionByName, [_block(df, i, name, *order) for i, (name, df, *order) in enumerate(blocks)])
    order = [F.col(c) for c in ("_number", "_weight", "_text", "content")]
    return number_rows(rows, order, "position").select("position", "block", "content")
