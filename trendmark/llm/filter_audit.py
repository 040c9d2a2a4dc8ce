"""What each filter of a cascade removes, alone, in every order, and as a fair share.

Removing documents is a game of the filters: the worth of a coalition is the number of
documents that at least one of its filters rejects.  The Hart-Mas-Colell potential of a
coalition follows from its worth and the potentials of the coalitions with one filter
less.  A filter's Shapley value, its removals averaged over all orders, is the potential
of all filters minus the potential of all but that one.  What a filter removes at its step of
an order is the worth of the coalition up to it minus that of the coalition before it, so
no order is ever run: all 32 coalitions of five filters come from one count per set of
failed filters.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmark.llm.common import read, stored

_BLANKS = r"[\x20\x09-\x0D]+"
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITALS_PERCENT = 5
SYMBOLS = r"[#$%&*|]"


def failed_rules(text: Column) -> dict[str, Column]:
    """Whether a text fails each rule that looks at the text alone; null counts as empty.

    A: too few words.  B: too many repeated words.  C: too many capitals.  D: a symbol of markup or code.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, _BLANKS), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < MIN_WORDS,
        "B": 100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * F.size(words),
        "C": 100 * capitals > MAX_CAPITALS_PERCENT * F.length(text),
        "D": text.rlike(SYMBOLS),
    }


def failures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` (the source, empty for null) and ``failed``, a bit for each of the filters A to E.

    E rejects a text that a smaller doc_id also has.  Rows that share a doc_id do not reject each
    other, and a row without one neither fails E nor makes others fail.
    """
    text = F.coalesce("text", F.lit(""))
    bits = sum(F.when(rule, 1 << i).otherwise(0) for i, rule in enumerate(failed_rules(F.col("text")).values()))
    # 128 bits and the length name a text; only these narrow rows are shuffled.
    rows = stored(
        docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), bits.alias("bits"), F.unhex(F.md5(text)).alias("name"), F.length(text).alias("n"))
    )
    first = rows.groupBy("name", "n").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    copy = F.col("is_first").isNull() & F.col("doc_id").isNotNull()
    return rows.join(first, ["name", "n", "doc_id"], "left").select(
        "doc_id", "part", (F.col("bits") + F.when(copy, 16).otherwise(0)).alias("failed")
    )


def _worths(failed: DataFrame, n_filters: int, counted: list[str]) -> DataFrame:
    """For each part, ``worth``: the sums of the ``counted`` columns over what each coalition rejects, by its number."""
    per_set = failed.groupBy("part", "failed").agg(*(F.sum(c).alias(c) for c in counted))
    rejected = F.col("failed").bitwiseAND(F.col("coalition")) != 0
    return (
        per_set.select("*", F.explode(F.sequence(F.lit(0), F.lit(2**n_filters - 1))).alias("coalition"))
        .groupBy("part", "coalition")
        .agg(*(F.sum(F.when(rejected, F.col(c)).otherwise(0)).alias(c) for c in counted), F.sum(counted[0]).alias("total"))
        .groupBy("part")
        .agg(F.array_sort(F.collect_list(F.struct("coalition", "total", *counted))).alias("worth"))
    )


def _potentials(worth: Column, n_filters: int) -> Column:
    """Potential of each coalition by number, times the factorial of the number of filters, which keeps it whole."""

    def add(done: Column, coalition: Column) -> Column:
        smaller = (
            F.when(coalition.bitwiseAND(1 << i) != 0, F.get(done, coalition - (1 << i))).otherwise(0) for i in range(n_filters)
        )
        scaled = factorial(n_filters) * F.get(worth, coalition) + sum(smaller)
        return F.concat(done, F.array(F.call_function("div", scaled, F.bit_count(coalition))))

    return F.aggregate(F.sequence(F.lit(1), F.lit(2**n_filters - 1)), F.array(F.lit(0).cast("bigint")), add)


def audit(failed: DataFrame, filters: str = "ABCDE", counted: tuple[str, ...] = ()) -> DataFrame:
    """What each filter removes at each step of every order, for each part.

    Takes rows of ``part`` and ``failed``, a bit for each of the ``filters`` (one letter each), and
    0/1 columns ``counted``.  Returns one row per part, ``filter_order`` and ``step`` with
    ``kept`` and ``removed`` by the step, ``redundant`` (rejected by its filter, but gone before),
    ``unique_fails`` (rejected by its filter only), ``shapley`` (its filter's removals summed over all
    orders), and for each counted column its sum over the removed rows as ``{column}_lost``.
    """
    n, everyone = len(filters), 2 ** len(filters) - 1
    worths = _worths(failed.withColumn("rows", F.lit(1)), n, ["rows", *counted])
    parts = worths.withColumn("potentials", _potentials(F.col("worth.rows"), n))
    orders = ["".join(order) for order in permutations(filters)]
    steps = parts.select("*", F.explode(F.lit(orders)).alias("filter_order")).select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("step")
    )

    def coalition(letters: Column) -> Column:
        return sum(F.when(F.contains(letters, F.lit(letter)), 1 << i).otherwise(0) for i, letter in enumerate(filters))

    steps = steps.withColumn("own", coalition(F.substr("filter_order", F.col("step"), F.lit(1)))).withColumn(
        "before", coalition(F.substr("filter_order", F.lit(1), F.col("step") - 1))
    )
    worth = lambda of, column="rows": F.get(F.col(f"worth.{column}"), of)
    upto = F.col("before") + F.col("own")
    removed = lambda column="rows": worth(upto, column) - worth(F.col("before"), column)
    others = everyone - F.col("own")
    return steps.select(
        "part",
        "filter_order",
        "step",
        (worth(F.lit(0), "total") - worth(upto)).alias("kept"),
        removed().alias("removed"),
        (worth(F.col("own")) - removed()).alias("redundant"),
        (worth(F.lit(everyone)) - worth(others)).alias("unique_fails"),
        *(removed(c).alias(f"{c}_lost") for c in counted),
        (F.get("potentials", F.lit(everyone)) - F.get("potentials", others)).alias("shapley"),
    )


def source_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """The interplay of five common filters on the documents of every source, with the good and toxic ones lost."""
    marks = read(spark, root, "labels").groupBy("doc_id").agg(
        *((F.max(F.col(c)) == 1).cast("int").alias(kind) for c, kind in (("quality", "good"), ("toxic", "toxic")))
    )
    failed = failures(read(spark, root, "documents")).join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    return audit(failed, counted=("good", "toxic"))
