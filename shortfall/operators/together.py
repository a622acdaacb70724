"""Products that run short in the same tasks more often than chance.

A pair counts once for each task that lacks both products.  All products that one
task lacks meet each other, but never in one place: a large task's products are dealt
into blocks, and each pair of blocks is counted on its own, so that no list grows
with the task.  Counts are added up before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortfall.operators.joins import keyed_join
from shortfall.operators.scope import outside_zone
from shortfall.session import checkpoint_dir

BLOCK = 64  # products of a task that meet at once, about


def lacking(assemblies: DataFrame, products: DataFrame) -> DataFrame:
    """``assembly_id, lm_code``, once for each product that a task outside the central warehouse lacks."""
    tasks = outside_zone(assemblies).select(F.col("id").alias("assembly_id"))
    short = products.filter(F.col("quantity") > F.col("collected_quantity")).select("assembly_id", "lm_code")
    return short.join(tasks, "assembly_id", "left_semi").distinct()


def pairs_per_task(lacks: DataFrame, block: int = BLOCK) -> DataFrame:
    """``lm_code_a, lm_code_b``, the lesser first, for each task that lacks both."""
    large = (lacks.groupBy("assembly_id").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
             .filter("blocks > 1"))
    blocks = F.coalesce("blocks", F.lit(1))
    dealt = (keyed_join(lacks, large, "assembly_id", "left")
             .withColumn("own", F.pmod(F.xxhash64("lm_code"), blocks).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}))
    # By blocks too, so that a large task is spread over the cluster.
    met = (dealt.repartition("assembly_id", "low", "high").groupBy("assembly_id", "low", "high")
           .agg(F.collect_list(F.when(F.col("own") <= F.col("other"), F.col("lm_code"))).alias("left"),
                F.collect_list(F.when(F.col("own") >= F.col("other"), F.col("lm_code"))).alias("right")))
    pairs = (met.select("low", "high", "right", F.explode("left").alias("a"))
             .select("low", "high", "a", F.explode("right").alias("b"))
             .filter((F.col("low") < F.col("high")) | (F.col("a") < F.col("b"))))
    return pairs.select(F.least("a", "b").alias("lm_code_a"), F.greatest("a", "b").alias("lm_code_b"))


def short_together(assemblies: DataFrame, products: DataFrame, least: int = 5, block: int = BLOCK) -> DataFrame:
    """Pairs of products that ``least`` tasks or more lack together, and more of them than chance would have it.

    ``lift`` is the number of tasks that lack both over the number to expect if
    products ran short independently; only pairs above 1 are returned.
    """
    checkpoint_dir(assemblies.sparkSession)
    lacks = lacking(assemblies, products).checkpoint()  # two narrow columns, read several times
    n = lacks.select(F.count_distinct("assembly_id")).first()[0]
    # A product that fewer tasks lack is in no pair.
    tasks = lacks.groupBy("lm_code").agg(F.count(F.lit(1)).alias("tasks")).filter(F.col("tasks") >= least).checkpoint()
    both = (pairs_per_task(keyed_join(lacks, tasks.select("lm_code"), "lm_code"), block)
            .groupBy("lm_code_a", "lm_code_b").agg(F.count(F.lit(1)).alias("tasks_both"))
            .filter(F.col("tasks_both") >= least))
    for side in ("a", "b"):
        both = both.join(tasks.select(F.col("lm_code").alias(f"lm_code_{side}"), F.col("tasks").alias(f"tasks_{side}")),
                         f"lm_code_{side}")
    expected = F.col("tasks_a").cast("double") * F.col("tasks_b")
    return both.withColumn("lift", F.col("tasks_both") * F.lit(float(n)) / expected).filter("lift > 1").select(
        "lm_code_a", "lm_code_b", "tasks_a", "tasks_b", "tasks_both", "lift")
