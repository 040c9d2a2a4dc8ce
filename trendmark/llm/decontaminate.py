"""Benchmark decontamination: short test items found inside long documents.

Plain MinHash compares whole sets, so a short item vanishes in a long document.
Here the items are partitioned by size, and each partition has its own signature
length: one more than the shingles that a document may lack and still contain the item.  A
document that contains the item therefore holds at least one signature hash, whatever its
length.  The rarest shingles make the signature, with the lowest hashes among equals, so a
phrase that many items share does not pair them with every document that has it.
Pairs found that way are verified by their exact shared shingles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendmark.llm.common import SHINGLE_WORDS, SIMILARITY, normal_words, read, shingles, small, stored


def item_shingles(items: DataFrame, similarity: float = SIMILARITY, n: int = SHINGLE_WORDS) -> DataFrame:
    """One row per item and distinct shingle: ``item_id``, ``n_item``, ``h`` and whether it is in the signature.

    Sizes are partitioned by powers of two; the signature length follows from the
    largest size of the partition.  Items of fewer than n words are one shingle of their
    own length, given in ``short``, which is 0 for the others.
    """
    words = items.select("item_id", normal_words(F.col("text")).alias("words")).filter(F.size("words") > 0)
    own = F.when(F.size("words") < n, F.array(F.xxhash64("words"))).otherwise(shingles(F.col("words"), n))
    rows = stored(
        words.select("item_id", F.when(F.size("words") < n, F.size("words")).otherwise(0).alias("short"), F.explode(own).alias("h"))
        .dropDuplicates(["item_id", "h"])
    )
    of_item = Window.partitionBy("item_id")
    largest = F.pow(2, F.ceil(F.log2("n_item")))
    length = largest - F.ceil(largest * similarity - 1e-9) + 1
    return (
        rows.join(rows.groupBy("h").agg(F.count("*").alias("items")), "h")
        .withColumn("n_item", F.count("*").over(of_item).cast("int"))
        .withColumn("at", F.row_number().over(of_item.orderBy("items", "h")))
        .select("item_id", "n_item", "short", "h", (F.col("at") <= length).alias("signature"))
    )


def find_items(
    docs: DataFrame, items: DataFrame, similarity: float = SIMILARITY, n: int = SHINGLE_WORDS
) -> DataFrame:
    """Pairs of document and test item whose shingles the document holds to at least ``similarity``.

    Takes ``docs`` (doc_id, text) and ``items`` (item_id, text); returns ``doc_id``,
    ``item_id``, ``n_shared``, ``n_item`` and ``containment``, one row per pair.
    Case and punctuation are ignored.  Null and empty texts match nothing.  Items under n
    words match where all their words follow each other.  Rows that share a doc_id, null
    included, count as one document, and rows that share an item_id as one item.
    """
    keyed = stored(item_shingles(items, similarity, n))
    lengths = sorted(r.short for r in keyed.select("short").distinct().collect())  # at most n
    rows = docs.select("doc_id", "text").withColumn("words", normal_words(F.col("text")))

    def exploded(words: DataFrame) -> DataFrame:
        runs = [shingles(F.col("words"), length or n) for length in lengths] or [F.array().cast("array<bigint>")]
        return words.select("doc_id", F.explode(F.concat(*runs)).alias("h"))

    signature = small(stored(keyed.filter("signature").select("h", "item_id")))
    pairs = stored(exploded(rows).join(signature, "h").select("doc_id", "item_id").distinct())
    found = small(stored(pairs.select("doc_id").distinct()))
    held = rows.alias("r").join(found.alias("f"), F.expr("r.doc_id <=> f.doc_id"), "left_semi")
    known = small(stored(keyed.select("h").distinct()))
    hits = exploded(held).join(known, "h", "left_semi").distinct()
    wanted = pairs.alias("p").join(small(keyed).alias("k"), F.expr("p.item_id <=> k.item_id")).select("p.doc_id", "p.item_id", "n_item", "h")
    shared = wanted.alias("w").join(hits.alias("t"), F.expr("w.doc_id <=> t.doc_id and w.h = t.h"))
    return (
        shared.groupBy("w.doc_id", "item_id")
        .agg(F.count("*").alias("n_shared"), F.max("n_item").alias("n_item"))
        .withColumn("containment", F.col("n_shared") / F.col("n_item"))
        .filter(F.col("containment") >= similarity - 1e-9)
    )


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document that contains a benchmark item, with the items it contains."""
    return find_items(read(spark, root, "documents"), read(spark, root, "benchmark"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain a test item; all columns and repeated rows stay.

    Items of fewer than five words are common phrases as well, so they condemn no document.
    """
    telling = items.filter(F.size(normal_words(F.col("text"))) >= SHINGLE_WORDS)
    found = small(stored(find_items(docs, telling).select(F.struct("doc_id").alias("found with an item")).distinct()))
    return docs.join(found, docs["doc_id"].eqNullSafe(found["found with an item"]["doc_id"]), "left_anti")
