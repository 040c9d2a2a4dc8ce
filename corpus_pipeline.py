"""Pipeline that turns a raw corpus into a training mix.

Each stage takes the documents that the one before it kept.  Its result is written as
Parquet and read again, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmark.llm import decontaminate, line_dedup, mixing, near_duplicates, toxicity
from trendmark.llm.common import SIMILARITY, intermediates_deleted, read
from trendmark.sources.store import scratch_root


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject; without labels, all of them."""
    model = toxicity.learn_from_tables(docs, read(spark, sf_dir, "labels"))
    return docs.filter(toxicity.toxicity_score(model, F.col("text")) < 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that occur earlier.

    A document that keeps less than a fifth of its text was a copy, so what is left of it goes too.
    Null and empty texts stay.
    """
    left = line_dedup.dedupe_lines(docs.withColumn("chars before", F.length("text")))
    copied = (F.col("lines_removed") > 0) & (F.length("text") < (1 - SIMILARITY) * F.col("chars before"))
    left = left.filter(~F.coalesce(copied, F.lit(False)) & ((F.col("lines_removed") == 0) | F.col("text").rlike(r"\S")))
    return left.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates; null and empty texts all stay."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item; without items, all of them."""
    return decontaminate.drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents chosen for the target weights, with the epochs to train on each; texts without words are not."""
    return mixing.mix(mixing.with_domain(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is kept in the shared scratch folder."""
    docs = read(spark, sf_dir, "documents")
    folder = f"{scratch_root(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        with intermediates_deleted(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
