"""Decoding the three feeds into readings.

All of these are narrow: they transform rows in place, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmark.functions import local_date, nan_to_null, round_decimal

# Measure types of a measure group that become readings.
WEIGHT_TYPE = 1
BODY_FAT_TYPE = 6

# Form limits of a manual entry, ends included.
WEIGHT_LIMITS = (30.0, 200.0)
BODY_FAT_LIMITS = (0.0, 100.0)

_PAYLOAD_SCHEMA = "totalAverage string, _corrupt_record string"
# Numbers only: a string or boolean weight reads as NULL, the other field is kept.
_AVERAGE_SCHEMA = "weight double, bodyFat double"


def decode_summaries(raw: DataFrame) -> DataFrame:
    """Attach ``parsed`` (payload is a JSON object), ``weight`` and ``body_fat``.

    The payload is parsed once with ``totalAverage`` kept as text, so that a
    truncated or non-object payload is told apart from one whose average is
    absent, NULL or of an unexpected type.  Grams become kilograms at two
    decimals; missing, non-numeric, NaN or zero grams give a NULL weight.

    The parsed document is produced by a one-element ``explode``: filters on
    it cannot be pushed below a generator, so the optimizer cannot copy the
    parse into each predicate and every payload is parsed once.
    """
    cols = raw.columns
    doc = F.from_json(
        F.col("payload"), _PAYLOAD_SCHEMA, {"columnNameOfCorruptRecord": "_corrupt_record"}
    )
    step = raw.select(*cols, F.explode(F.array(doc)).alias("_doc"))
    step = step.select(
        *cols,
        (F.col("_doc").isNotNull() & F.col("_doc._corrupt_record").isNull()).alias("parsed"),
        F.from_json(F.col("_doc.totalAverage"), _AVERAGE_SCHEMA).alias("_avg"),
    )
    grams = nan_to_null(F.col("_avg.weight"))
    grams = F.when(grams != 0, grams)
    return step.select(
        *cols,
        "parsed",
        round_decimal(grams / F.lit(1000.0), 2).alias("weight"),
        F.col("_avg.bodyFat").alias("body_fat"),
    )


def parse_daily_summaries(raw: DataFrame) -> DataFrame:
    """Decode each successfully fetched day summary into weight (kg) and body fat.

    One row per row without an error whose payload is a JSON object; no cursor
    or deduplication is applied.
    """
    return (
        decode_summaries(raw)
        .filter(F.col("error").isNull() & F.col("parsed"))
        .select("subject_id", "arrival_seq", "date", "weight", "body_fat")
    )


def quarantine_payloads(raw: DataFrame) -> DataFrame:
    """Failed summary fetches with a reason: ``no_data`` or ``error``.

    A fetch failed when it has an error, or when its payload is missing or is
    not a JSON object.  ``no_data`` means the error says "No data" or "404".
    """
    decoded = decode_summaries(raw)
    err = F.col("error")
    return decoded.filter(err.isNotNull() | ~F.col("parsed")).select(
        "subject_id",
        "arrival_seq",
        "date",
        F.when(err.contains("No data") | err.contains("404"), "no_data")
        .otherwise("error")
        .alias("reason"),
        err.alias("message"),
    )


def _last_measure(measures, measure_type: int):
    picked = F.filter(measures, lambda m: m["type"] == measure_type)
    last = F.try_element_at(picked, F.lit(-1))
    unit = last["unit"]
    value = last["value"].cast("double")
    # value * 10^unit, dividing for negative units so that 99800e-3 is exactly 99.8.
    return F.when(unit < 0, value / F.pow(F.lit(10.0), -unit)).otherwise(
        value * F.pow(F.lit(10.0), unit)
    )


def parse_measure_groups(raw: DataFrame, tz: str = "UTC") -> DataFrame:
    """Pivot each measure group into its calendar date (in ``tz``), weight and body fat.

    The last measure of a type in list order wins; values are not rounded.
    """
    return raw.select(
        "subject_id",
        "arrival_seq",
        "measured_at",
        local_date(F.col("measured_at"), tz).alias("date"),
        _last_measure(F.col("measures"), WEIGHT_TYPE).alias("weight"),
        _last_measure(F.col("measures"), BODY_FAT_TYPE).alias("body_fat"),
    )


def clean_manual_entries(raw: DataFrame) -> DataFrame:
    """Check manual entries against the form limits and round them.

    ``reject_reason`` is NULL for an accepted entry.  Weight is rounded to two
    decimals, body fat to one; a body fat of exactly 0 is the form's empty
    value and becomes NULL (the test precedes rounding, so 0.04 stays 0.0).
    """
    w, bf = F.col("weight"), F.col("body_fat")
    reason = (
        F.when(~w.between(*WEIGHT_LIMITS), "weight_out_of_range")
        .when(bf.isNotNull() & ~bf.between(*BODY_FAT_LIMITS), "body_fat_out_of_range")
    )
    return raw.select(
        "subject_id",
        "arrival_seq",
        "date",
        round_decimal(w, 2).alias("weight"),
        F.when(bf != 0, round_decimal(bf, 1)).alias("body_fat"),
        reason.alias("reject_reason"),
    )


def drop_missing_weight(readings: DataFrame) -> DataFrame:
    """Keep readings that carry a weight (not NULL, not NaN)."""
    w = F.col("weight")
    return readings.filter(w.isNotNull() & ~F.isnan(w))


def union_feeds(summaries: DataFrame, groups: DataFrame, manual: DataFrame) -> DataFrame:
    """One readings table of decoded rows with a weight from the three feeds.

    ``summaries`` and ``groups`` are parsed feed rows, ``manual`` cleaned
    entries; rejected entries and rows without a weight are left out, and every
    repeat stays.
    """
    cols = ["subject_id", "feed", "arrival_seq", "date", "weight", "body_fat", "measured_at"]
    s = summaries.withColumn("feed", F.lit("summary"))
    g = groups.withColumn("feed", F.lit("group"))
    m = manual.filter(F.col("reject_reason").isNull()).withColumn("feed", F.lit("manual"))
    out = s.unionByName(g, allowMissingColumns=True).unionByName(m, allowMissingColumns=True)
    return drop_missing_weight(out.select(*cols))
