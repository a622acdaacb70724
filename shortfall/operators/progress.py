"""How picking goes on: shortages of a line or product over the snapshots of its task.

A task is sent again while it is picked, each time with the quantities found so
far.  The stored tables keep the last state of each line only; these operators
read all applied lines instead (see :func:`shortfall.operators.ingest.judge_messages`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortfall.functions.expressions import missing_units

TASK = ["order_number", "task_id"]
PLACE = ("seq", "apos", "lpos")  # of a line among all lines received


def line_progress(lines: DataFrame) -> DataFrame:
    """Missing units of each line when first and last received, and what was found in between.

    A line is a SKU and ordered quantity of a task.  It counts once for each
    message that holds it; ``recovered`` is negative if more is missing than at first.
    """
    key = [*TASK, "lm_code", "quantity"]
    at, state = F.struct(*PLACE), F.struct("received_at", "missing")
    # One row per line and message first, so that messages are counted without a distinct aggregate.
    sent = (lines.withColumn("missing", missing_units()).withColumnRenamed("line_received_at", "received_at").groupBy(*key, "seq")
            .agg(F.min_by(state, at).alias("first"), F.max_by(state, at).alias("last")))
    return (sent.groupBy(*key)
            .agg(F.min_by("first", "seq").alias("first"), F.max_by("last", "seq").alias("last"), F.count("*").alias("snapshots"))
            .select(*key, F.col("first.received_at").alias("first_seen"), F.col("last.received_at").alias("last_seen"), "snapshots",
                    F.col("first.missing").alias("first_missing"), F.col("last.missing").alias("last_missing"),
                    (F.col("first.missing") - F.col("last.missing")).alias("recovered")))


def still_missing(tasks: DataFrame, lines: DataFrame) -> DataFrame:
    """Units missing per SKU in the newest snapshot of each task, that snapshot being all that is known of the task.

    In a snapshot, the last of several lines with the same SKU and ordered quantity counts.
    """
    newest = (tasks.groupBy(*TASK).agg(F.max_by(F.struct("seq", "apos", "received_at"), F.struct("seq", "apos")).alias("newest"))
              .select("newest.*"))
    now = (lines.withColumn("missing", missing_units()).join(newest, ["seq", "apos"])
           .groupBy(*TASK, "lm_code", "quantity", "received_at")
           .agg(F.max_by(F.struct(*PLACE, "missing", "title"), F.struct(*PLACE)).alias("line")))
    titled = F.when(F.col("line.title") != "", F.struct(*[F.col(f"line.{part}") for part in PLACE]))
    # Per task first, so that tasks are counted without a distinct aggregate on a frequent SKU.
    short = (now.groupBy("lm_code", *TASK, "received_at")
             .agg(F.sum("line.missing").alias("missing"), F.max(F.struct(titled.alias("at"), "line.title")).alias("titled")))
    return (short.groupBy("lm_code")
            .agg(F.max("titled").alias("titled"), F.sum("missing").alias("missing_quantity"),
                 F.count_if(F.col("missing") > 0).alias("tasks"),
                 F.max(F.when(F.col("missing") > 0, F.col("received_at"))).alias("last_seen"))
            .filter("missing_quantity > 0")
            .select("lm_code", F.when(F.col("titled.at").isNotNull(), F.col("titled.title")).alias("title"),
                    "missing_quantity", "tasks", "last_seen"))
