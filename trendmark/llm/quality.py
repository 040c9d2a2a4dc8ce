"""Quality rules as a short-circuit cascade, the rule that rejects most per unit of cost first.

Each rule's cost and share of rejections are measured on a bounded sample.  The
rules then become one CASE expression in order of rejections per cost, so a bad
document is settled by a cheap rule and never reaches the dear ones.  The order
changes the time taken, never which documents are kept.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmark.llm.common import read

SAMPLE_ROWS = 2_000
BLANK = r"[\x20\x09-\x0D]+"


@dataclass(frozen=True)
class QualityRule:
    """``fails`` is true for a document to reject; it may use any column of the input."""

    name: str
    fails: Column


def measures(docs: DataFrame) -> DataFrame:
    """Add ``words`` and the word measures of ``text`` as the column ``m``.

    Null and empty text have zero everywhere.  A word is a run of characters other
    than space, tab, and line or page breaks.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.withColumn("words", F.array_remove(F.split(text, BLANK), ""))
    words = F.col("words")
    windows = F.when(
        F.size(words) >= 3,
        F.transform(F.sequence(F.lit(1), F.size(words) - 2), lambda i: F.xxhash64(F.slice(words, i, 3))),
    ).otherwise(F.array().cast("array<bigint>"))
    filled = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = split.withColumn("windows", windows).withColumn("lines", F.when(text.contains("\n"), filled))
    return split.withColumn(
        "m",
        F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            F.length(F.regexp_replace(text, BLANK, "")).cast("bigint").alias("word_chars"),
            (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("bigint").alias("n_symbols"),
            F.coalesce(F.size("lines") - F.size(F.array_distinct("lines")), F.lit(0)).cast("bigint").alias("n_dup_lines"),
            _repeat_words(F.col("windows")).cast("bigint").alias("n_repeat_words"),
        ),
    ).drop("windows", "lines")


def _repeat_words(windows: Column) -> Column:
    """Words covered by three-word windows that occur at least twice.

    Sorting the windows with their positions puts equal ones side by side.  Each
    repeated window then adds the words up to the next repeated one, three at most.
    """
    order = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated(order: Column) -> Column:
        same = lambda x, k: F.coalesce(F.get(order, k)["h"] == x["h"], F.lit(False))
        return F.filter(order, lambda x, k: same(x, k - 1) | same(x, k + 1))

    held = lambda value, use: F.get(F.transform(F.array(value), use), F.lit(0))
    covered = lambda at: F.aggregate(
        at,
        F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
        lambda s, i: F.struct(i.alias("last"), (s["n"] + F.least(F.lit(3), i - s["last"])).alias("n")),
        lambda s: s["n"],
    )
    places = held(order, lambda o: F.sort_array(F.transform(repeated(o), lambda x: x["i"])))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(held(places, covered))


def cascade_order(sample: DataFrame, rules: list[QualityRule]) -> list[QualityRule]:
    """The rules by rejections per second on a sample, highest first.

    Each rule runs alone over the cached sample.  An empty sample keeps the order.
    """
    sample = sample.cache()
    try:
        if not sample.count():
            return list(rules)
        rates = []
        for rule in rules:
            began = time.monotonic()
            rejected = sample.agg(F.count_if(rule.fails)).first()[0]
            rates.append(rejected / max(time.monotonic() - began, 1e-6))
        return [rules[i] for i in sorted(range(len(rules)), key=lambda i: -rates[i])]
    finally:
        sample.unpersist()


def apply_cascade(docs: DataFrame, rules: list[QualityRule]) -> Column:
    """Name of the first rule that rejects the row, or null; later rules are not evaluated.

    A rule that is null for a row does not reject it.
    """
    verdict = F.lit(None).cast("string")
    for rule in reversed(rules):
        verdict = F.when(rule.fails, F.lit(rule.name)).otherwise(verdict)
    return verdict


def default_rules() -> list[QualityRule]:
    """Limits that running text in any language stays well within."""
    m = F.col("m")
    text = F.coalesce(F.col("text"), F.lit(""))
    letters = F.length(text) - F.length(F.regexp_replace(text, r"\p{L}+", ""))
    return [
        QualityRule("symbols", 10 * m["n_symbols"] > m["n_words"] * 3),
        QualityRule("word_length", (m["word_chars"] > 20 * m["n_words"]) | (m["word_chars"] < 2 * m["n_words"])),
        QualityRule("repeated_lines", 2 * m["n_dup_lines"] > F.size(F.split(text, "\n"))),
        QualityRule("few_letters", 2 * letters < m["word_chars"]),
        QualityRule("few_distinct_words", 20 * F.size(F.array_distinct("words")) < F.least(m["n_words"], F.lit(1000))),
    ]


def first_rows(docs: DataFrame, rows: int) -> DataFrame:
    """Up to ``rows`` rows of the table's first file, so that a sample of a large table reads little of it."""
    files = docs.inputFiles()[:1]
    return (docs.sparkSession.read.schema(docs.schema).parquet(*files) if files else docs).limit(rows)


def quality_verdicts(spark: SparkSession, root: str, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Word measures of every document, whether it fails the base limits, and whether it is kept."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    rules = cascade_order(measures(first_rows(docs, sample_rows)), default_rules())
    m = F.col("m")
    failed = (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])
    judged = measures(docs).withColumn("failed", failed)
    return judged.select(
        "doc_id",
        *(m[name].alias(name) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        F.col("failed").alias("base_failed"),
        F.when(F.col("failed"), F.lit(False)).otherwise(apply_cascade(judged, rules).isNull()).alias("kept"),
    )
