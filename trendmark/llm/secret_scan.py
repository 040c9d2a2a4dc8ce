"""Secret scanning over every version of every file, each distinct content scanned once.

Contents are addressed by their SHA-256.  A ledger keeps, for each content, the
findings of each rule version that has scanned it.  A run scans only the pairs of
content and rule version that the ledger lacks, and joins the findings back to all
paths holding the content, so copies and unchanged versions cost no second scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmark.llm.common import read, stored


@dataclass(frozen=True)
class Rule:
    """A pattern; ``group`` must capture at least ``least`` characters for a match to count."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
RULES = (
    *BASE_RULES,
    Rule("pem", r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)

_SPANS = "array<struct<start:bigint,end:bigint>>"
LEDGER = f"blob binary, findings map<string,{_SPANS}>"


def _spans(text: Column, rule: Rule) -> Column:
    """Spans of a rule's matches in code points: lengths of the matches and of the text between them, added up."""
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    captured = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)) if rule.group else found
    parts = F.arrays_zip(
        F.transform(F.slice(F.split(text, rule.pattern, -1), 1, F.size(found)), F.length).alias("gap"),
        F.transform(found, F.length).alias("hit"),
        F.transform(captured, F.length).alias("captured"),
    )
    none = F.array().cast(_SPANS)

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + part["gap"]
        end = start + part["hit"]
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        out = F.when(part["captured"] >= rule.least, F.concat(state["out"], span)).otherwise(state["out"])
        return F.struct(end.alias("at"), out.alias("out"))

    start = F.struct(F.lit(0).cast("bigint").alias("at"), none.alias("out"))
    return F.when(text.rlike(rule.pattern), F.aggregate(parts, start, add, lambda s: s["out"])).otherwise(none)


def update_ledger(history: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """New ledger rows for contents of ``history`` (path, text) that some rule version has not scanned.

    Without a ledger every distinct content is new.  Null text counts as empty.
    A returned row holds only the findings that were missing.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    blobs = history.select(F.unhex(F.sha2(text, 256)).alias("blob"), text.alias("text"))
    if ledger is None:
        todo = blobs.dropDuplicates(["blob"]).withColumn("seen", F.array().cast("array<string>"))
    else:
        seen = (
            ledger.select("blob", F.explode(F.map_keys("findings")).alias("rule"))
            .filter(F.col("rule").isin([r.key for r in rules]))
            .groupBy("blob")
            .agg(F.collect_set("rule").alias("seen"))
        )
        complete = seen.filter(F.size("seen") == len(rules))
        todo = blobs.join(complete, "blob", "left_anti").dropDuplicates(["blob"]).join(seen, "blob", "left")
    scans = [
        F.when(~F.coalesce(F.array_contains("seen", r.key), F.lit(False)), _spans(F.col("text"), r)).alias(r.key)
        for r in rules
    ]
    entries = F.array(*(F.struct(F.lit(r.key).alias("key"), F.col(f"`{r.key}`").alias("value")) for r in rules))
    return todo.select("blob", *scans).select(
        "blob", F.map_from_entries(F.filter(entries, lambda e: e["value"].isNotNull())).alias("findings")
    )


def _ranked(rank: int, rule: Rule) -> Column:
    spans = F.coalesce(F.col("findings")[rule.key], F.array().cast(_SPANS))
    fixed = F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind")
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), *fixed, s["end"].alias("end")))


def scan_history(
    history: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES
) -> tuple[DataFrame, DataFrame]:
    """Findings of every row of ``history`` (path, text), and the stored new ledger rows.

    The findings keep one row per row of ``history``, repeated and null paths
    included: ``path`` and ``spans``, an array of (start, rank, kind, end) in order
    of start, then of the rules.  Offsets are in code points, the end is exclusive.
    Add the new rows to the ledger for the next run.
    """
    new = stored(update_ledger(history, ledger, rules))
    known = new if ledger is None else ledger.select("blob", "findings").unionByName(new)
    ranked = F.concat(*(_ranked(rank, rule) for rank, rule in enumerate(rules)))
    found = known.select("blob", ranked.alias("spans")).filter(F.size("spans") > 0)
    if ledger is not None:  # a content scanned by rules of different runs has several rows
        found = found.groupBy("blob").agg(F.flatten(F.collect_list("spans")).alias("spans"))
    paths = history.select("path", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("blob"))
    empty = F.array().cast("array<struct<start:bigint,rank:int,kind:string,end:bigint>>")
    joined = paths.join(found, "blob", "left")
    return joined.select("path", F.sort_array(F.coalesce("spans", empty)).alias("spans")), new


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts and a digest of the base rules' spans, and all spans as text."""
    docs = read(spark, root, "documents")
    found, _ = scan_history(docs.select(F.col("doc_id").alias("path"), "text"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    base = F.filter("spans", lambda s: s["rank"] < len(BASE_RULES))
    return found.select(
        F.col("path").alias("doc_id"),
        *(count(r.kind).alias(f"n_{r.kind}") for r in BASE_RULES),
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )
