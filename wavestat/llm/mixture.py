"""Mixing sources to target weights along a tree of domains, languages and sources.

A token budget flows from the root to the leaves by weight. No branch gets more
than its leaves can give in the allowed epochs; what one branch lacks goes to its
siblings first and reaches other branches only once those are full. Every leaf
then gives whole epochs and, of a last one, a prefix in a seeded order.
Everything is a DataFrame expression.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wavestat.llm.tables import materialise

WORDS = r"[^\x20\x09-\x0D]+"
# Each leaf's order is dealt into this many runs by hash, so that no task needs a whole leaf.
RUNS = 4096


def share_budget(children: DataFrame, parent: Sequence[str], capacity: str, weight: str, budget: str) -> DataFrame:
    """Add ``given``: each child's part of its parent's ``budget``.

    Parts are in proportion to ``weight`` but never above ``capacity``. What full
    children leave goes to the others by weight. In order of capacity for each unit
    of weight, the full children come first, so running sums find the level at
    which the rest share. A budget above the total capacity fills every child.
    Children of weight 0 get nothing and do not count for the level.
    """
    fill = Window.partitionBy(*parent).orderBy("ratio", *[c for c in children.columns if c not in (*parent, "ratio")])
    earlier, whole = fill.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(*parent)
    rated = children.withColumn("ratio", F.when(F.col(weight) > 0, F.col(capacity) / F.col(weight)).otherwise(F.lit(float("inf"))))
    left_weight = F.sum(weight).over(whole) - F.coalesce(F.sum(weight).over(earlier), F.lit(0.0))
    left_budget = F.col(budget) - F.coalesce(F.sum(capacity).over(earlier), F.lit(0.0))
    levels = rated.withColumn("level", F.when(left_weight > 0, F.greatest(left_budget, F.lit(0.0)) / left_weight).otherwise(0.0))
    # The first child that is not full sets the level for itself and all after it; of equal ratios the first has the highest.
    open_level = -F.min(F.when((F.col(weight) > 0) & (F.col("ratio") > F.col("level")), F.struct(F.col("ratio"), (-F.col("level")).alias("level")))).over(whole)["level"]
    given = F.when(F.col(weight) <= 0, 0.0).when(open_level.isNull(), F.col(capacity)).otherwise(F.least(F.col(capacity), open_level * F.col(weight)))
    return levels.withColumn("given", given).drop("ratio", "level")


def mix_sources(documents: DataFrame, levels: dict[str, Column], weights: dict[str, dict[str, float]] | None = None,
                budget_share: float = 0.8, max_epochs: int = 1, seed: int = 7, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Choose how often each row enters the mixture.

    ``levels`` names the tree's levels from the top with an expression for each;
    a null value counts as ``unknown``. ``weights`` gives, for a level, the weights of its
    values among siblings; every other value weighs 1, and weight 0 leaves a branch
    out. The budget is ``budget_share`` of all tokens (words between white space),
    those of left-out branches included; a leaf may be used up to ``max_epochs`` times.

    Returns every row with ``id``, the levels, ``n_tokens`` and ``epochs``: how many
    copies the mixture takes, 0 for none. Within a leaf each epoch takes the same seeded
    order, and a row is in the last, partial epoch if all rows up to and
    including it fit into what is left. Rows without words enter with each begun epoch.
    """
    names = list(levels)
    weights = weights or {}
    rows = materialise(documents.select(
        F.col(id).alias("row_id"), *[F.coalesce(c.cast("string"), F.lit("unknown")).alias(n) for n, c in levels.items()],
        F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long").alias("n_tokens"),
        F.xxhash64(F.lit(seed), F.col(id)).alias("place")).withColumn("run", F.pmod("place", F.lit(RUNS))), "mixture")

    runs = rows.groupBy(*names, "run").agg(F.sum("n_tokens").alias("tokens"))

    def weight_of(name: str) -> Column:
        weight = F.lit(1.0)
        for value, w in weights.get(name, {}).items():
            weight = F.when(F.col(name) == value, float(w)).otherwise(weight)
        return weight

    # A leaf under a weight of 0 at any level can take nothing, so no branch above it may count on its tokens.
    is_open = reduce(and_, [weight_of(name) > 0 for name in names])
    leaves = runs.groupBy(*names).agg(F.sum("tokens").alias("tokens")).withColumn("open", is_open)
    usable = F.when(F.col("open"), F.col("tokens")).otherwise(0)
    nodes = None
    for depth, name in enumerate(names):
        parent, own = names[:depth], names[:depth + 1]
        children = leaves.groupBy(*own).agg((F.sum(usable) * max_epochs).cast("double").alias("capacity"), F.sum("tokens").alias("tokens")).withColumn("weight", weight_of(name))
        everything = F.sum("tokens").over(Window.partitionBy())
        placed = children.join(nodes, parent) if parent else children.withColumn("budget", everything * budget_share)
        placed = placed.drop("tokens")
        nodes = share_budget(placed, parent, "capacity", "weight", "budget").select(*own, F.col("given").alias("budget"))

    budgets = leaves.join(nodes, names).select(
        *names, F.when(~F.col("open"), F.lit(0)).when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(F.lit(1)).alias("full"), "tokens", "budget")
    before = Window.partitionBy(*names).orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.withColumn("before", F.coalesce(F.sum("tokens").over(before), F.lit(0))).drop("tokens")
    placed = starts.join(budgets, names).select(*names, "run", "before", "full", (F.col("budget") - F.col("full") * F.col("tokens")).alias("rest"))
    upto = Window.partitionBy(*names, "run").orderBy("place", "row_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ordered = rows.withColumn("upto", F.sum("n_tokens").over(upto)).join(placed, [*names, "run"])
    partial = (F.col("before") + F.col("upto") <= F.col("rest") + 1e-6) & (F.col("rest") > 0)
    return ordered.select(F.col("row_id").alias(id), *names, "n_tokens", (F.col("full") + partial.cast("long")).alias("epochs"))
