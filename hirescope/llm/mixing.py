"""Mixing sources to target weights along a tree, such as domain, language, source.

A token budget flows from the root to the leaves in proportion to weights.  What a
branch can't supply goes to its siblings first, and to more distant branches only
when these are exhausted too.  Each leaf then fills its share with whole epochs
and the beginning of one more, freshly shuffled epoch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope.llm.running import draw, pieces_for, running_total
from hirescope.llm.scratch import Scratch


def branch_weight(level: str, weights: dict[str, float], other: float) -> Column:
    """The weight of the branch named in column ``level``."""
    chosen = F.lit(float(other))
    for name, weight in weights.items():
        chosen = F.when(F.col(level) == name, float(weight)).otherwise(chosen)
    return chosen


def share_out(branches: DataFrame, parent: list[str]) -> DataFrame:
    """Split each parent's ``budget`` among its branches by ``weight``, none above its ``supply``.

    All branches with something left get the same amount per weight.  That level
    is found in one pass over the branches, those that run out first in front.
    """
    out_at = F.col("supply") / F.col("weight")
    within = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
    ordered = within.orderBy("out_at", *[c for c in branches.columns if c not in ("supply", "weight", "budget")])
    rest = ordered.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    levels = (
        branches.withColumn("out_at", out_at)
        .withColumn("level", (F.col("budget") - F.sum("supply").over(so_far) + F.col("supply")) / F.sum("weight").over(rest))
        .withColumn("lasting", F.when(F.col("out_at") > F.col("level"), F.col("level")))
        .withColumn("common", F.max("lasting").over(within))  # the first one's; later ones are lower
    )
    share = F.when(F.col("lasting").isNull(), F.col("supply")).otherwise(F.col("weight") * F.col("common"))
    return levels.withColumn("budget", share).drop("out_at", "level", "lasting", "common")


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float] | None], budget: float, max_epochs: int, other: float) -> DataFrame:
    """Tokens for every leaf; ``leaves`` has the level columns and ``tokens``."""
    shared = None
    for depth, level in enumerate(levels):
        parent = levels[:depth]
        branches = leaves.groupBy(*parent, level).agg((F.sum("tokens") * float(max_epochs)).alias("supply"))
        named = weights.get(level, {})
        branches = branches.withColumn("weight", F.greatest("supply", F.lit(1.0)) if named is None else branch_weight(level, named, other))
        branches = branches.join(shared, parent) if parent else branches.withColumn("budget", F.lit(float(budget)))
        shared = share_out(branches, parent).select(*parent, level, "budget")
    return shared


def mix(
    docs: DataFrame,
    levels: list[str],
    weights: dict[str, dict[str, float] | None],
    tokens: Column,
    budget: float | None = None,
    max_epochs: int = 4,
    min_epochs: int = 0,
    other: float = 1.0,
    id_col: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Add ``copies``: how often each row belongs in the mixture (0: not at all).

    ``weights`` gives weights by level and branch name, relative to those of the
    siblings; unnamed branches have weight ``other``.  All weights are positive.
    None instead of a level's weights shares out by the tokens that branches have.
    ``budget`` is the number of tokens wanted, by default as many as there are; no
    row is used more than ``max_epochs`` times, so a larger budget isn't reached,
    and none less than ``min_epochs`` times, whatever the budget.
    A leaf may exceed its share by less than one row.

    Null branch names are one branch together with empty ones.  Rows without
    tokens come along with whole epochs.  Repeated rows are drawn independently.
    """
    keys = [f"_level{i}" for i in range(len(levels))]
    held = docs.select(
        F.struct(*(docs[c] for c in docs.columns if c != "copies")).alias("row"),
        *(F.coalesce(docs[level].cast("string"), F.lit("")).alias(key) for level, key in zip(levels, keys, strict=True)),
        docs[id_col].alias("id"),
        F.coalesce(tokens, F.lit(0)).cast("long").alias("tokens"),
    )
    leaves = held.groupBy(*keys).agg(F.sum("tokens").alias("tokens"), F.count("*").alias("rows"))
    known = leaves.agg(F.sum("tokens"), F.sum("rows")).first()
    wanted = float((known[0] or 0) if budget is None else budget)
    by_key = {key: weights.get(level, {}) for level, key in zip(levels, keys, strict=True)}
    budgets = leaf_budgets(leaves, keys, by_key, wanted, max_epochs, other)
    plan = budgets.join(leaves, keys).select(
        *keys,
        F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(1).alias("epochs"),
        F.when(F.col("tokens") > 0, F.col("budget") % F.col("tokens")).otherwise(0).alias("more"),
    )
    # Each epoch has a shuffle of its own; only the one that isn't used whole matters.
    # The plan is written first, so that Spark knows whether it is small enough to broadcast.
    plan = Scratch(docs.sparkSession, "mixing").keep(plan, "plan")
    shuffled = held.join(plan, keys).withColumn("draw", draw(F.col("epochs") + seed * 1_000, *keys, "id"))
    placed = running_total(shuffled, keys, "draw", ["draw", "id", "tokens"], F.col("tokens"), pieces_for(known[1] or 0))
    started = (F.col("before") < F.col("more") - 1e-3).cast("int")
    return placed.select("row.*", F.greatest(F.least(F.col("epochs") + started, F.lit(max_epochs)), F.lit(min_epochs)).cast("int").alias("copies"))
