"""Mixing sources to target weights by hierarchical budgeting.

The sources form a tree, such as domain, language, source.  A token budget goes down
the tree by the weights of the branches.  A branch that has too few tokens passes the
rest to its siblings; only what a whole subtree cannot use returns to the level above.
Each leaf then fills its budget with whole epochs and the start of one more, in an
order seeded for that epoch.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendmark.llm.common import read, small, stored

LEVELS = ("domain", "lang", "source")
# Sources holding a tenth of the corpus or more are bulk crawls; the rest are favoured.
BULK_SHARE = 0.1
WEIGHTS = {"domain": {"bulk": 0.4, "niche": 0.6}, "lang": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}}
BUDGET_SHARE = 0.5
MAX_EPOCHS = 4


def token_count(text: Column) -> Column:
    """Words between blanks; none for null and empty texts."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), r"\s+"), "")).cast("bigint")


def _weight(of: Mapping[str, float], value: Column) -> Column:
    if not of:
        return F.lit(1.0)
    known = F.create_map(*(F.lit(x) for pair in of.items() for x in pair))
    return F.coalesce(F.get(F.map_values(F.map_filter(known, lambda k, _: k == value)), F.lit(0)), F.lit(min(of.values())))


def leaf_budgets(
    leaves: DataFrame, weights: Mapping[str, Mapping[str, float]], levels: Sequence[str], share: float, max_epochs: float
) -> DataFrame:
    """Token budget of each leaf.

    ``leaves`` has ``leaf``, the array of its values by level, and ``tokens``.  The total
    budget is ``share`` of all tokens.  Siblings get tokens in proportion to their weights,
    at most ``max_epochs`` times what their subtree holds: with siblings in order of size
    per weight, the common level is the highest that the budget left after the smaller
    ones allows.  Values without a weight get the smallest one of their level, and a level
    without weights is shared evenly.
    """
    leaves = leaves.withColumn("most", F.col("tokens") * max_epochs)
    parents = leaves.agg(F.sum("tokens") * share).toDF("budget").select(F.array().cast("array<string>").alias("parent"), "budget")
    for depth, level in enumerate(levels, 1):
        nodes = (
            leaves.groupBy(F.slice("leaf", 1, depth).alias("node"))
            .agg(F.sum("most").alias("most"))
            .withColumn("parent", F.slice("node", 1, depth - 1))
            .withColumn("weight", _weight(weights.get(level, {}), F.element_at("node", depth)).cast("double"))
            .filter("weight > 0")
        )
        siblings = Window.partitionBy("parent")
        by_size = siblings.orderBy(F.col("most") / F.col("weight"), "node")
        before = F.coalesce(F.sum("most").over(by_size.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        left = F.sum("weight").over(by_size.rowsBetween(Window.currentRow, Window.unboundedFollowing))
        parents = (
            nodes.join(parents, "parent")
            .withColumn("water", (F.col("budget") - before) / left)
            .withColumn("budget", F.least("most", F.col("weight") * F.max("water").over(siblings)))
            .select(F.col("node").alias("parent"), "budget")
        )
    return parents.withColumnRenamed("parent", "leaf")


def mix(
    docs: DataFrame,
    weights: Mapping[str, Mapping[str, float]] = WEIGHTS,
    levels: Sequence[str] = LEVELS,
    share: float = BUDGET_SHARE,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """The selected rows of ``docs`` with ``epochs``, the number of times to train on each.

    ``docs`` has doc_id, text and the ``levels`` columns, which may be null.  All columns
    stay, but for one named ``epochs``, which is replaced.  A leaf's last epoch takes documents in seeded order until the budget is
    reached; the document that crosses it is included whole.  Documents without words
    are not selected.  Repeated rows count each.
    """
    clashing = {name: f"{name} of the document" for name in ("mix", "plan", "start") if name in docs.columns}
    docs = docs.withColumnsRenamed(clashing)
    values = F.array(*(F.coalesce(F.col(level).cast("string"), F.lit("")) for level in levels))
    place = F.xxhash64(F.lit(seed), F.col("mix.epoch"), "doc_id", F.hash("text"))
    rows = docs.withColumn("mix", F.struct(values.alias("leaf"), token_count(F.col("text")).alias("tokens")))
    rows = rows.filter("mix.tokens > 0")
    leaves = stored(rows.groupBy("mix.leaf").agg(F.sum("mix.tokens").alias("tokens"), F.count("*").alias("rows")))
    # Each leaf's order is cut into as many slots as the square root of its rows.
    plan = stored(
        leaves.join(leaf_budgets(leaves, weights, levels, share, max_epochs), "leaf")
        .withColumn("epoch", F.floor(F.col("budget") / F.col("tokens") + 1e-9))
        .withColumn("rest", F.greatest(F.lit(0.0), F.col("budget") - F.col("epoch") * F.col("tokens")))
        .select("leaf", "epoch", "rest", F.ceil(F.sqrt("rows")).alias("slots"))
    )

    def placed(plan: DataFrame) -> DataFrame:
        """Rows with their leaf's plan and their place in its order, from 0 to 1."""
        named = small(plan).select(F.struct("*").alias("plan"))
        joined = rows.join(named, F.col("mix.leaf") == F.col("plan.leaf"))
        joined = joined.withColumn("mix", F.struct("mix.tokens", "plan.*")).drop("plan")
        at = F.shiftrightunsigned(place, 11) / float(2**53)
        return joined.withColumn("mix", F.struct("mix.*", at.alias("at"), F.floor(at * F.col("mix.slots")).alias("slot")))

    slots = placed(plan).groupBy("mix.leaf", "mix.slot", "mix.rest").agg(F.sum("mix.tokens").alias("tokens"))
    along = Window.partitionBy("leaf").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    last = (
        slots.withColumn("before", F.coalesce(F.sum("tokens").over(along), F.lit(0)))
        .filter("before < rest")
        .groupBy("leaf")
        .agg(F.max("slot").alias("last"), F.max("before").alias("before"))
    )
    plan = stored(plan.join(last, "leaf", "left").fillna({"last": -1, "before": 0}))
    final = placed(plan)
    # Only the rows of the slot in which the budget ends need their exact order.
    settled = final.filter("mix.slot != mix.last").withColumn("epochs", F.expr("mix.epoch + int(mix.slot < mix.last)"))
    order = Window.partitionBy("mix.leaf").orderBy("mix.at", "doc_id", "mix.tokens").rowsBetween(Window.unboundedPreceding, -1)
    edge = final.filter("mix.slot = mix.last").withColumn("start", F.coalesce(F.sum("mix.tokens").over(order), F.lit(0)))
    edge = edge.withColumn("epochs", F.expr("mix.epoch + int(mix.before + start < mix.rest)")).drop("start")
    chosen = settled.unionByName(edge).drop("mix").filter("epochs > 0")
    return chosen.withColumnsRenamed({own: name for name, own in clashing.items()})


def with_domain(docs: DataFrame, bulk_share: float = BULK_SHARE) -> DataFrame:
    """Add ``domain``: bulk for sources that hold at least ``bulk_share`` of the rows, else niche."""
    total = docs.count()
    bulk = docs.groupBy("source").count().filter(F.col("count") >= bulk_share * total)
    names = [r.source for r in bulk.collect()]  # at most 1 / bulk_share sources
    return docs.withColumn("domain", F.when(F.coalesce("source", F.lit("")).isin([n or "" for n in names]), "bulk").otherwise("niche"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents chosen for a mix at the target weights, with their epochs."""
    docs = with_domain(read(spark, root, "documents").select("doc_id", "text", "lang", "source"))
    return mix(docs).select("doc_id", *LEVELS, token_count(F.col("text")).alias("n_tokens"), "epochs")
