"""Keeping task roll-ups current while product flags and deletions stream in.

Admin actions arrive by id but apply in ``(acted_at, action_id)`` order, up to
days late.  So each changed line carries the position in the log of the flag it
has, and a flag that arrives late doesn't replace a later one.  A delete is
final; deleted lines are kept as rows marked so.

A micro-batch looks up only the lines it names.  It writes these lines as they
are now, and their tasks' roll-ups with the difference added.  Repeats of an
action and replayed batches come to the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortfall.functions.expressions import missing_units
from shortfall.operators.admin import admin_log, log_order, pick
from shortfall.operators.joins import keyed_join
from shortfall.operators.rollups import refresh_assembly_metrics
from shortfall.streaming.store import BatchStore


def flag_events(log: DataFrame) -> DataFrame:
    """``id, at, flag, deletes``: of each line named, its last flag with the place in the log, and whether it is deleted."""
    acts = pick(log, "product", ["blacklist", "unblacklist", "delete"]).filter("target_id IS NOT NULL")
    at = F.when(F.col("action") != "delete", log_order())
    return acts.groupBy(F.col("target_id").alias("id")).agg(
        F.max(at).alias("at"), F.max_by(F.col("action") == "blacklist", at).alias("flag"), (F.count_if(F.col("action") == "delete") > 0).alias("deletes"))


class LiveMetrics:
    def __init__(self, spark: SparkSession, assemblies: DataFrame, products: DataFrame, out_dir: str, whole_every: int = 50):
        self.spark = spark
        self.assemblies = assemblies
        self.initial = products.withColumns({"flagged": F.lit(None).cast("struct<acted_at: timestamp, action_id: long>"), "deleted": F.lit(False)})
        self.store = BatchStore(spark, f"{out_dir}/batches")
        self.whole_every = whole_every

    def _lines(self, before: int | None = None) -> DataFrame:
        return self.store.current("products", self.initial, before=before)

    def products(self) -> DataFrame:
        """The lines that are left, with their flags."""
        return self._lines().filter("NOT deleted").drop("flagged", "deleted")

    def rollups(self, before: int | None = None) -> DataFrame:
        """``assembly_id, products_count, total_missing_quantity`` of every task."""
        start = refresh_assembly_metrics(self.assemblies, self.initial)
        return self.store.current("assembly_rollups", start, "assembly_id", before)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        events = flag_events(admin_log(batch)).checkpoint()
        lines, rollups = self._lines(batch_id), self.rollups(batch_id)
        shown = ~F.col("black_list") & ~F.col("deleted")
        later = F.col("at").isNotNull() & (F.col("flagged").isNull() | (F.col("at") > F.col("flagged")))
        named = (keyed_join(lines, events, "id", "inner").withColumn("was_shown", shown)
                 .withColumns({"black_list": F.when(later, F.col("flag")).otherwise(F.col("black_list")),
                               "flagged": F.when(later, F.col("at")).otherwise(F.col("flagged")), "deleted": F.col("deleted") | F.col("deletes")})
                 .withColumn("change", shown.cast("long") - F.col("was_shown").cast("long")).checkpoint())
        changes = named.filter("change <> 0").groupBy("assembly_id").agg(
            F.sum("change").alias("lines"), F.sum(F.col("change") * missing_units()).alias("missing"))
        folder = self.store.begin(batch_id)
        whole = batch_id % self.whole_every == 0
        # Where all roll-ups are written, they are worked out once, changed or not.
        new_rollups = keyed_join(rollups, changes, "assembly_id", "left" if whole else "inner").select("assembly_id", *(
            (F.col(total) + F.coalesce(change, F.lit(0).cast("long"))).alias(total)
            for total, change in (("products_count", "lines"), ("total_missing_quantity", "missing"))))
        changed = named.select(*lines.columns)
        if whole:
            changed = keyed_join(lines, changed.select("id"), "id", "left_anti").unionByName(changed)
        for name, rows in (("products", changed), ("assembly_rollups", new_rollups)):
            rows.write.parquet(f"{folder}/{name}{'' if whole else '_changed'}.parquet")
        self.store.commit(folder)
