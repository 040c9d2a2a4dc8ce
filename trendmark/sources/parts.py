"""Tables whose writes replace only the parts they touch, and take effect all at once.

A part holds one slice (a month, a feed) of one bucket of subjects.  A write puts the new
version of the parts it touches into a folder of its own, then adds a small pointer file that
names the folder of every part.  Readers follow the newest pointer, so a write that stops halfway
changes nothing for them, and a reader that has started keeps its version.  There is one writer
at a time.  Folders that no pointer in use names may be deleted by whoever runs the
deployment; this module deletes nothing.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ROWS_PER_PART = 4_000_000
_PLACE = ["slice", "bucket"]
_PIECES = 8  # tasks that a large part is merged in


@dataclass(frozen=True)
class Version:
    """One state of a table: the number of subject buckets and the folder of each part."""

    number: int
    buckets: int
    folders: dict[str, str]


def _files(spark: SparkSession, path: str):
    """The file system that holds ``path``, and a function that makes its path objects."""
    to_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return to_path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), to_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system holds it."""
    fs, to_path = _files(spark, path)
    return bool(fs.exists(to_path(path)))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether there is a folder at ``path``, on whatever file system holds it."""
    fs, to_path = _files(spark, path)
    return bool(fs.exists(to_path(path)) and fs.getFileStatus(to_path(path)).isDirectory())


def write_note(spark: SparkSession, path: str, note: dict) -> None:
    """Write a small JSON file that appears complete or not at all."""
    fs, to_path = _files(spark, path)
    if fs.exists(to_path(path)):
        raise RuntimeError(f"{path} exists: another writer is at work")
    unfinished = to_path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(unfinished, False)
    out.write(bytearray(json.dumps(note).encode()))
    out.close()
    if not fs.rename(unfinished, to_path(path)):
        raise RuntimeError(f"could not write {path}")


def read_note(spark: SparkSession, path: str) -> dict:
    fs, to_path = _files(spark, path)
    stream = fs.open(to_path(path))
    text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    stream.close()
    return json.loads(text)


def version(spark: SparkSession, path: str, number: int | None = None) -> Version | None:
    """The newest version of a table, or the one with this number; None if there is none."""
    fs, to_path = _files(spark, path)
    if number is None:
        found = fs.globStatus(to_path(f"{path}/_versions/*.json")) or []
        number = max((int(f.getPath().getName().removesuffix(".json")) for f in found), default=None)
    return None if number is None else Version(number, **read_note(spark, f"{path}/_versions/{number}.json"))


def buckets_for(rows: int, slices: int = 12) -> int:
    """Buckets that keep parts near :data:`ROWS_PER_PART` rows."""
    return max(1, rows // (slices * ROWS_PER_PART))


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("subject_id"), F.lit(buckets)).cast("int").alias("bucket")


def _slice(value: Column) -> Column:
    return F.when(value.rlike("^[A-Za-z0-9_-]+$"), value).otherwise("other").alias("slice")


def _put(
    rows: DataFrame, path: str, old: Version | None, buckets: int, untouched: dict[str, str], dealt: bool = False
) -> None:
    """Write ``rows`` (with slice and bucket) as new parts and make them valid beside the untouched ones.

    ``dealt`` rows are dealt out and sorted by part already.
    """
    spark = rows.sparkSession
    folder = f"version={uuid.uuid4().hex[:12]}"
    if not dealt:
        rows = rows.hint("rebalance", *_PLACE).sortWithinPartitions(*_PLACE, "subject_id")
    rows.write.partitionBy(*_PLACE).parquet(f"{path}/{folder}")
    fs, to_path = _files(spark, path)
    written = [f.getPath() for f in fs.globStatus(to_path(f"{path}/{folder}/slice=*/bucket=*")) or []]
    folders = untouched | {f"{p.getParent().getName()}/{p.getName()}": folder for p in written}
    write_note(spark, f"{path}/_versions/{old.number + 1 if old else 0}.json", {"buckets": buckets, "folders": folders})


def no_rows(spark: SparkSession, schema: str) -> DataFrame:
    """A table without rows that the optimizer knows to be empty, so that joins and unions with it vanish."""
    fields = StructType.fromDDL(schema).fields
    return spark.range(1).filter(F.lit(False)).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in fields))


def _read(spark: SparkSession, path: str, schema: str, folders: dict[str, str]) -> DataFrame:
    if not folders:
        return no_rows(spark, f"{schema}, slice string, bucket int")
    parts = [f"{path}/{folder}/{part}" for part, folder in folders.items()]
    placed = f"{schema}, version string, slice string, bucket int"
    return spark.read.schema(placed).option("basePath", path).parquet(*parts).drop("version")


def create_empty(spark: SparkSession, path: str, buckets: int) -> None:
    """Make a table without rows where there is none yet; this runs no job."""
    write_note(spark, f"{path}/_versions/0.json", {"buckets": buckets, "folders": {}})


def create(rows: DataFrame, path: str, slice_by: Column, buckets: int) -> None:
    """Make ``rows`` (with a ``subject_id``) the whole content of a table."""
    spark = rows.sparkSession
    _put(rows.select("*", _slice(slice_by), _bucket(buckets)), path, version(spark, path), buckets, {})


def read(
    spark: SparkSession, path: str, schema: str, subjects: DataFrame | None = None, number: int | None = None
) -> DataFrame:
    """Rows of a table, of its newest version unless ``number`` is given.

    With ``subjects``, only the buckets that hold one of those subjects are read; they may hold others too.
    """
    found = version(spark, path, number)
    folders = found.folders
    if subjects is not None and found.buckets > 1:
        wanted = {f"bucket={r.bucket}" for r in subjects.select(_bucket(found.buckets)).distinct().collect()}
        folders = {part: folder for part, folder in folders.items() if part.split("/")[1] in wanted}
    return _read(spark, path, schema, folders).drop(*_PLACE)


def replace(
    spark: SparkSession, path: str, schema: str, fresh: DataFrame, changed: DataFrame, key: list[str], slice_by: Column
) -> int:
    """Replace the rows whose ``key`` is in ``changed`` by ``fresh``; returns the number of parts written.

    The key determines the slice, and ``changed`` covers all of ``fresh``.  Only touched parts are read and
    written, once.  The same call twice leaves the same rows.
    """
    old = version(spark, path)
    placed = lambda df: df.select("*", _slice(slice_by), _bucket(old.buckets))
    # At most one row for each part of the table.
    touched = {f"slice={r.slice}/bucket={r.bucket}" for r in placed(changed).select(*_PLACE).distinct().collect()}
    if not touched:
        return 0
    before = {part: folder for part, folder in old.folders.items() if part in touched}
    untouched = {part: folder for part, folder in old.folders.items() if part not in touched}
    # Where the fresh rows are the changed ones, they are not shuffled a second time as keys.
    others = None if changed is fresh else placed(changed).select(*_PLACE, *key)
    merged = _merged(_read(spark, path, schema, before), placed(fresh), others, key)
    _put(merged, path, old, old.buckets, untouched, True)
    return len(touched)


def _merged(stored: DataFrame, fresh: DataFrame, changed: DataFrame | None, key: list[str]) -> DataFrame:
    """``fresh`` and the ``stored`` rows without a key of ``fresh`` or ``changed``, dealt out and sorted by part.

    Rows move once: they meet the changed keys where their part is written.
    """
    marked = lambda df, role: df.withColumn("_role", F.lit(role))
    rows = marked(stored, "stored").unionByName(marked(fresh, "fresh"))
    if changed is not None:
        rows = rows.unionByName(marked(changed, "changed"), allowMissingColumns=True)
    rows = rows.withColumn("_piece", F.pmod(F.xxhash64(*key), F.lit(_PIECES))).repartition(*_PLACE, "_piece")
    # In this order the window leaves the rows as the files need them, so they are sorted once.
    of_key = Window.partitionBy(*_PLACE, *key, "_piece")
    has_key = F.concat(*(F.col(k).cast("string") for k in key)).isNotNull()  # a null equals nothing
    replaced = has_key & F.max(F.col("_role") != "stored").over(of_key)
    kept = rows.withColumn("_replaced", replaced).filter((F.col("_role") == "fresh") | ((F.col("_role") == "stored") & ~F.col("_replaced")))
    return kept.sortWithinPartitions(*_PLACE, "subject_id").drop("_role", "_piece", "_replaced")


def replace_slice(spark: SparkSession, path: str, fresh: DataFrame, name: str) -> None:
    """Make ``fresh`` the whole content of one slice; other slices stay as they are."""
    old = version(spark, path)
    untouched = {part: folder for part, folder in old.folders.items() if not part.startswith(f"slice={name}/")}
    _put(fresh.select("*", F.lit(name).alias("slice"), _bucket(old.buckets)), path, old, old.buckets, untouched)
