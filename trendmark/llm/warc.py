"""Web archive records, and the resolution of not-modified revisits.

A crawler that fetches an unchanged page stores a revisit record without a body.  Each
revisit is joined as of its time to the latest earlier full response of the same
canonical URL.  Full means status 200 and not cut short by the crawler: redirects, error
pages and partial answers are no earlier state of the page.  If their validators agree,
the revisit gets that response's body and its headers, updated by those that a
not-modified answer may change.  A revisit that was stored because the body had the same digest
as before is judged by the digests instead.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendmark.llm.common import small, stored

DELIMITER = "\nWARC/1."  # what the version lines of all 1.x formats share, with the end of the line before
_BREAK = "\r\n\r\n"
# Headers that describe the stored body; a not-modified answer does not change them.
BODY_HEADERS = ("content-encoding", "content-length", "content-range", "content-type", "transfer-encoding")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Records of WARC 1.x files, one string ``record`` each; plain files are split between tasks.

    Records end where their Content-Length says, so a body may hold lines that start like a record.
    Records without a length end at the next such line.  Bytes that are no UTF-8 are read as
    Latin-1, one letter for each byte.  A record that ends before its length, or that such a line cuts just
    where a file was split between tasks, is marked as truncated.
    """
    pieces = spark.read.text(path, lineSep=DELIMITER).select(F.col("value").cast("binary").alias("piece"), "_metadata.file_path")
    return pieces.mapInArrow(_whole_records, "record string")


def _whole_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the pieces of a file, in order, until each record has its length."""
    held, missing, file = [], 0, None

    def record() -> str:
        raw = DELIMITER.encode().join(held)
        start = raw.find(b"\r\n") + 2  # after the version
        end = _length(raw)
        if missing > 0:
            raw = raw[:start] + b"WARC-Truncated: length\r\n" + raw[start:]
        elif end:
            raw = raw[:end] + _BREAK.encode()
        elif raw.endswith(b"\r"):
            raw += b"\n"  # the delimiter took it
        try:
            return raw[start:].decode()
        except UnicodeDecodeError:
            return raw[start:].decode("latin-1")

    for batch in batches:
        done = []
        for piece, path in zip(batch.column("piece").to_pylist(), batch.column("file_path").to_pylist(), strict=True):
            if held and missing > 0 and path == file:
                held.append(piece)
                missing -= len(DELIMITER) + len(piece)
            else:
                if held:
                    done.append(record())
                held, file = [piece], path
                missing = _length(piece) - len(piece)
        yield pa.RecordBatch.from_arrays([pa.array(done, pa.string())], ["record"])
    if held:
        yield pa.RecordBatch.from_arrays([pa.array([record()], pa.string())], ["record"])


def _length(record: bytes) -> int:
    """Bytes of a record up to the end of its content; 0 if it does not tell."""
    head = record.find(_BREAK.encode())
    told = re.search(rb"(?i)\r\ncontent-length: *(\d+)", record[: max(head, 0)])
    return head + len(_BREAK) + int(told[1]) if told else 0


def _headers(block: Column) -> Column:
    """Header names in lower case with their values; repeated headers are joined by commas."""
    lines = F.filter(F.split(block, "\r\n"), lambda line: line.contains(":"))
    name = lambda line: F.lower(F.trim(F.substring_index(line, ":", 1)))
    value = lambda line: F.trim(F.substr(line, F.instr(line, ":") + 1))
    names = F.array_distinct(F.transform(lines, name))
    return F.map_from_arrays(
        names, F.transform(names, lambda n: F.array_join(F.transform(F.filter(lines, lambda x: name(x) == n), value), ", "))
    )


def canonical_url(url: Column) -> Column:
    """Scheme-free address: host in lower case without www and default port, sorted query, no fragment."""
    parts = r"^(?i)(https?)://(?:[^/@?#]*@)?(?:www\.)?([^/:?#]+)(?::(?:80|443)(?=[/?#]|$))?(:\d+)?([^?#]*)\??([^#]*)(?:#.*)?$"
    part = lambda i: F.regexp_extract(F.trim(url), parts, i)
    path = F.when(part(4) == "", "/").otherwise(part(4))
    query = F.array_join(F.array_sort(F.split(part(5), "&")), "&")
    whole = F.concat(F.lower(part(2)), part(3), path, F.when(query == "", "").otherwise(F.concat(F.lit("?"), query)))
    return F.when(part(2) == "", F.trim(url)).otherwise(whole)


def parse_records(records: DataFrame) -> DataFrame:
    """Fields of response and revisit records.

    They are ``record_id``, ``type``, ``url``, ``at``, ``full``, ``digest``, ``by_digest``, ``headers`` and ``body``.

    Other record types, null records and those without an id or a readable date are
    left out.  A revisit has no body.  ``full`` tells whether a response holds the whole page,
    ``by_digest`` whether a revisit stands for a body with the same digest.
    """
    record = F.col("record")
    http = F.substr(record, F.instr(record, _BREAK) + len(_BREAK))
    parsed = records.select(
        _headers(F.substring_index(record, _BREAK, 1)).alias("warc"),
        F.substring_index(http, _BREAK, 1).alias("head"),
        F.when(F.instr(http, _BREAK) > 0, F.substr(http, F.instr(http, _BREAK) + len(_BREAK))).alias("body"),
    )
    return parsed.select(
        F.col("warc")["warc-record-id"].alias("record_id"),
        F.col("warc")["warc-type"].alias("type"),
        F.col("warc")["warc-target-uri"].alias("url"),
        F.try_to_timestamp(F.col("warc")["warc-date"]).alias("at"),
        (
            (F.col("warc")["warc-type"] == "response")
            & F.col("head").rlike(r"^HTTP/\S+ +200(\s|$)")
            & F.col("warc")["warc-truncated"].isNull()
        ).alias("full"),
        F.col("warc")["warc-payload-digest"].alias("digest"),
        F.coalesce(F.col("warc")["warc-profile"].contains("identical-payload-digest"), F.lit(False)).alias("by_digest"),
        _headers(F.col("head")).alias("headers"),
        F.when(F.col("warc")["warc-type"] == "response", F.regexp_replace("body", r"(\r\n){1,2}\z", "")).alias("body"),
    ).filter("type in ('response', 'revisit') and record_id is not null and at is not null")


def latest_responses(captures: DataFrame) -> DataFrame:
    """For each revisit the latest response of its URL that is not later: ``record_id``, ``full_id``.

    ``captures`` has key, at, type, record_id; all its responses count.  Rows are sorted by URL and time across
    all tasks, so one URL with many captures is spread over several.  What a task needs
    from those before it is one row per task.  ``full_id`` is null without a response.
    """
    order = ["key", "at", "type", "record_id"]  # a response precedes a revisit of the same second
    tasks = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = stored(captures.select(order).repartitionByRange(tasks, *order).withColumn("task", F.spark_partition_id()))
    full = F.when(F.col("type") == "response", F.col("record_id"))
    spread = placed.groupBy("key", "task").agg(F.max_by(full, F.when(full.isNotNull(), F.struct("at", "record_id"))).alias("last"))
    by_key = Window.partitionBy("key")
    before = by_key.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        spread.withColumn("tasks", F.count("*").over(by_key))
        .withColumn("carried", F.last("last", ignorenulls=True).over(before))
        .filter("tasks > 1 and carried is not null")
        .select("key", "task", "carried")
    )
    along = Window.partitionBy("task", "key").orderBy("at", "type", "record_id")
    found = placed.withColumn("own", F.last(full, ignorenulls=True).over(along)).filter("type = 'revisit'")
    joined = found.join(small(stored(carried)), ["key", "task"], "left")
    return joined.select("record_id", F.coalesce("own", "carried").alias("full_id"))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Every revisit of parsed ``captures`` with the content it stands for.

    Returns ``record_id``, ``url``, ``at``, ``full_id``, ``status``, ``headers`` and ``body``.
    The status is resolved, no_response when no earlier full response exists, or changed when
    an entity tag, or else a modification time, that both have differs (or the digest); only resolved
    rows have a body.  Repeated records count once.
    """
    captures = captures.filter("type = 'revisit' or full")
    keyed = captures.select(canonical_url(F.col("url")).alias("key"), "at", "type", "record_id").distinct()
    pairs = stored(latest_responses(keyed))
    revisits = captures.filter("type = 'revisit'").select("record_id", "url", "at", "by_digest", F.col("digest").alias("new_digest"), F.col("headers").alias("new")).dropDuplicates(["record_id"])
    full = captures.filter("type = 'response'").select(F.col("record_id").alias("full_id"), "digest", F.col("headers").alias("old"), "body")
    full = full.dropDuplicates(["full_id"])
    joined = revisits.join(pairs, "record_id").join(full, "full_id", "left")
    tag = lambda headers: F.regexp_replace(F.col(headers)["etag"], "^W/", "")
    valid = F.coalesce(tag("new") == tag("old"), F.col("new")["last-modified"] == F.col("old")["last-modified"], F.lit(True))
    same = F.when(F.col("by_digest"), F.coalesce(F.col("digest") == F.col("new_digest"), F.lit(True))).otherwise(valid)
    status = F.when(F.col("old").isNull(), "no_response").when(same, "resolved").otherwise("changed")
    allowed = F.map_filter("new", lambda k, _: ~k.isin(*BODY_HEADERS))
    kept = F.map_filter("old", lambda k, _: ~F.map_contains_key(allowed, k))
    return joined.withColumn("status", status).select(
        "record_id",
        "url",
        "at",
        "full_id",
        "status",
        F.when(F.col("status") == "resolved", F.map_concat(kept, allowed)).otherwise(F.col("new")).alias("headers"),
        F.when(F.col("status") == "resolved", F.col("body")).alias("body"),
    )
