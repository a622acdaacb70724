"""Drawing documents so that their sources make up given shares of all tokens.

Sources form a tree: domains, their languages, and the sources in each language.
A budget of tokens is handed down from the root by weight.  A node that has too
few tokens for its share takes what it has, and what is missing goes to its
siblings; only if all of them are used up does it go to the branches beside
their parent.  Each leaf then draws its tokens from shuffled passes over its
documents: whole passes first, and of the last one the beginning.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shortfall.operators.joins import BROADCAST_BYTES, data_bytes, keyed_join
from shortfall.session import checkpoint_dir

STEPS = 4096  # into which a leaf's shuffled order is first divided to find where its draw ends


@dataclass(frozen=True)
class Mix:
    """What to draw.

    ``weights`` gives by level the weight of a value among its siblings; others
    have weight 1.  ``share`` is the budget as a share of all tokens there are,
    and no document is drawn more than ``passes`` times.
    """

    levels: tuple[str, ...]
    weights: dict[str, dict[str, float]] = field(default_factory=dict)
    share: float = 0.8
    passes: int = 1
    seed: int = 17


def _node(levels: tuple[str, ...]) -> list[Column]:
    """Level columns as text, so that rows without a value form a branch of their own."""
    return [F.coalesce(F.col(level).cast("string"), F.lit("")).alias(level) for level in levels]


def _order(mix: Mix, epoch: Column) -> Column:
    """Place of a document in a pass over its leaf: a hash that differs from pass to pass."""
    return F.pmod(F.xxhash64("doc_id", epoch + mix.seed), F.lit(1 << 40))


def budgets(leaves: DataFrame, mix: Mix) -> DataFrame:
    """``leaves`` (a row per leaf with ``tokens``) with the ``budget`` of each.

    Among siblings the budget is filled like water: those whose room per weight
    is smallest are full first, and the others share the rest by weight.
    """
    room = leaves.withColumn("room", F.col("tokens") * F.lit(mix.passes))
    total = leaves.agg(F.sum("tokens").alias("n")).first()["n"] or 0
    above: DataFrame | None = None
    for depth in range(1, len(mix.levels) + 1):
        path, parent, level = mix.levels[:depth], list(mix.levels[:depth - 1]), mix.levels[depth - 1]
        given = [F.lit(x) for pair in mix.weights.get(level, {}).items() for x in pair]
        weight = F.coalesce(F.create_map(*given)[F.col(level)], F.lit(1.0)) if given else F.lit(1.0)
        nodes = room.groupBy(*path).agg(F.sum("room").alias("room")).withColumn("weight", weight.cast("double"))
        nodes = nodes.join(above, parent) if above is not None else nodes.withColumn("budget", F.lit(mix.share * total))
        siblings = Window.partitionBy(*parent)
        ranked = siblings.orderBy(F.col("room") / F.col("weight"), level)
        before = ranked.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        nodes = (nodes.withColumn("filled", F.sum("room").over(before))
                 .withColumn("open", F.sum("weight").over(siblings) - F.sum("weight").over(before))
                 .withColumn("full", F.col("filled") + F.col("open") * F.col("room") / F.col("weight") <= F.col("budget")))
        left = F.col("budget") - F.sum(F.when(F.col("full"), F.col("room")).otherwise(0)).over(siblings)
        weights = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(siblings)
        own = F.when(F.col("full"), F.col("room")).otherwise(left * F.col("weight") / weights)
        above = nodes.withColumn("own", F.least(own, "room")).select(*path, F.col("own").alias("budget"))
    return leaves.join(above, list(mix.levels))


def plan_draw(sized: DataFrame, mix: Mix) -> DataFrame:
    """For each leaf its ``tokens``, ``budget``, whole ``passes``, and up to which ``cut`` the last pass goes.

    ``sized`` has ``doc_id``, the levels and ``n_tokens`` of every document.  The
    end of a draw is looked for among steps of the shuffled order first, so only
    the documents of one step are ever sorted, however large a leaf is.
    """
    levels = list(mix.levels)
    leaves = sized.groupBy(*levels).agg(F.sum("n_tokens").alias("tokens")).filter("tokens > 0")
    plan = (budgets(leaves, mix).withColumn("passes", F.floor(F.col("budget") / F.col("tokens") + 1e-9))
            .withColumn("rest", F.col("budget") - F.col("passes") * F.col("tokens")).checkpoint())
    placed = keyed_join(sized, plan.select(*levels, "passes", "rest"), levels, "inner").withColumn("place", _order(mix, F.col("passes")))
    step = F.shiftright("place", 28)  # STEPS of 2**40
    steps = placed.groupBy(*levels, "rest", step.alias("step")).agg(F.sum("n_tokens").alias("n"))
    ordered = Window.partitionBy(*levels).orderBy("step")
    ends = (steps.withColumn("before", F.sum("n").over(ordered) - F.col("n"))
            .filter("before < rest and before + n >= rest").select(*levels, "step", "before"))
    inside = placed.withColumn("step", step).join(ends, [*levels, "step"])
    upto = Window.partitionBy(*levels).orderBy("place").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    cuts = (inside.withColumn("drawn", F.col("before") + F.sum("n_tokens").over(upto))
            .filter("drawn - n_tokens / 2 <= rest")  # the last document goes in if most of it fits
            .groupBy(*levels).agg(F.max("place").alias("cut")))
    starts = ends.select(*levels, F.shiftleft("step", 28).alias("start"))
    return (plan.join(starts, levels, "left").join(cuts, levels, "left")
            .select(*levels, "tokens", "budget", "passes",
                    F.coalesce("cut", F.col("start") - 1, F.lit(-1)).alias("cut")))


def draw(docs: DataFrame, plan: DataFrame, mix: Mix) -> DataFrame:
    """``docs`` with ``copies``: how many times the plan draws each; the levels must be columns of ``docs``.

    A document without tokens belongs to no budget and is drawn as its leaf's order says.
    """
    chosen = plan.select(F.struct(*mix.levels, "passes", "cut").alias("_leaf"))
    same = [node == F.col(f"_leaf.{level}") for node, level in zip(_node(mix.levels), mix.levels)]
    extra = _order(mix, F.col("_leaf.passes")) <= F.col("_leaf.cut")
    if data_bytes(chosen) <= BROADCAST_BYTES:  # a row for each leaf, so a large one isn't shuffled to it
        chosen = F.broadcast(chosen)
    return docs.join(chosen, same, "left").withColumn(
        "copies", F.coalesce(F.col("_leaf.passes") + extra.cast("long"), F.lit(0))).drop("_leaf")


def mix_documents(docs: DataFrame, tokens: Column, mix: Mix) -> DataFrame:
    """``docs`` with ``copies``, drawn by the number of ``tokens`` that each document has.

    Documents are counted once, in narrow rows; their texts aren't shuffled.
    Rows that share an id are drawn alike.  A column of ``docs`` named ``copies``
    is replaced.  No documents give none.
    """
    checkpoint_dir(docs.sparkSession)
    sized = docs.select("doc_id", *_node(mix.levels), tokens.alias("n_tokens")).checkpoint()
    return draw(docs, plan_draw(sized, mix), mix)
