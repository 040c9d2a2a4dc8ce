"""Clusters of vectors around centroids, found by a progressive search over Walsh-Hadamard coefficients.

The transform turns 64 whole numbers into 64 others and keeps squared distances but for a
factor of 64, so every comparison is exact.  Its coefficients run from coarse to fine.  A
vector's distance to all centroids is summed up over the coarse ones first; the centroid that
looks nearest then is measured in full, and a centroid whose part of the distance already
exceeds that is left out.  The few that remain get all 64 coefficients.

The transform is linear, so the sums of coefficients also give the exact means of the vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmark.llm.common import read, stored

DIMENSIONS = 64
SCALE = 256
LARGEST = 1 << 15  # components from here on would make distances overflow
CLUSTERS = 40
ROUNDS = 5
_LEVELS = (4, 8, 16, 32, 64)
_CHUNK = 2048  # vectors compared at once


def transform(x: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of each row of 64 integers; twice the transform is 64 times the row."""
    for half in (1, 2, 4, 8, 16, 32):
        pairs = x.reshape(len(x), -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), DIMENSIONS)
    return x


# Coefficients in order of the sign changes of their wave, from coarse to fine.
_COARSE_FIRST = np.argsort((np.diff(transform(np.eye(DIMENSIONS, dtype=np.int64)), axis=1) != 0).sum(axis=1), kind="stable")


def nearest(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid, the smaller in a tie, and 64 times its squared distance.

    Both arguments hold coefficients from coarse to fine.
    """
    parts = np.zeros((len(x), len(centroids)), np.int64)
    for k in range(_LEVELS[0]):
        parts += (x[:, k, None] - centroids[None, :, k]) ** 2
    most = ((x - centroids[parts.argmin(axis=1)]) ** 2).sum(axis=1)
    row, near = np.nonzero(parts <= most[:, None])
    part = parts[row, near]
    for lo, hi in zip(_LEVELS, _LEVELS[1:], strict=False):
        part = part + ((x[row, lo:hi] - centroids[near, lo:hi]) ** 2).sum(axis=1)
        left = part <= most[row]
        row, near, part = row[left], near[left], part[left]
    parts[:] = np.iinfo(np.int64).max
    parts[row, near] = part
    best = parts.argmin(axis=1)
    return best, parts[np.arange(len(x)), best]


def _chunks(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    x = batch.column("coefficients").flatten().to_numpy().reshape(-1, DIMENSIONS).astype(np.int64)
    return (x[lo : lo + _CHUNK] for lo in range(0, len(x), _CHUNK))


def coefficients(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``coefficients``, from coarse to fine, of floor(256 * x) for the components x of each ``embedding``.

    Vectors of another length than 64, and those with a null, non-finite or very large component
    (32,768 or more either way), are left out.
    """
    fits = lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < LARGEST), F.lit(False))
    whole = vectors.filter((F.size("embedding") == DIMENSIONS) & F.forall("embedding", fits)).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(SCALE * x.cast("double")).cast("int")).alias("coefficients")
    )

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turned = [transform(x)[:, _COARSE_FIRST].astype(np.int32) for x in _chunks(batch)] or [np.empty((0, DIMENSIONS), np.int32)]
            flat = np.concatenate(turned).ravel()
            lists = pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, DIMENSIONS, dtype=np.int32), pa.array(flat))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), lists], ["vec_id", "coefficients"])

    return whole.mapInArrow(turn, whole.schema)


def _means(x: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids moved to the means of their vectors, rounded down; those without vectors stay."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(len(centroids), np.int64), np.zeros((len(centroids), DIMENSIONS), np.int64)
        for batch in batches:
            for chunk in _chunks(batch):
                best, _ = nearest(chunk, centroids)
                counts += np.bincount(best, minlength=len(centroids))
                np.add.at(sums, best, chunk)
        names = ["cluster", "n", *(f"s{k}" for k in range(DIMENSIONS))]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (np.arange(len(centroids)), counts, *sums.T)], names)

    columns = ["n", *(f"s{k}" for k in range(DIMENSIONS))]
    schema = ", ".join(f"{c} bigint" for c in ("cluster", *columns))
    totals = x.select("coefficients").mapInArrow(add, schema).groupBy("cluster").agg(*(F.sum(c).alias(c) for c in columns))
    moved = centroids.copy()
    for cluster, n, *sums in totals.filter("n > 0").collect():  # a row for each centroid
        natural = np.empty((1, DIMENSIONS), np.int64)
        natural[0, _COARSE_FIRST] = sums
        moved[cluster] = transform(transform(natural) // DIMENSIONS // n)[0, _COARSE_FIRST]
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 2) -> tuple[DataFrame, list[list[int]]]:
    """Assign each vector (``vec_id``, ``embedding``) to the nearest of ``clusters`` centroids.

    Returns ``vec_id``, ``cluster`` and the squared ``distance`` in units of 1/256, one row per vector
    that :func:`coefficients` keeps, and the centroids' components in the same units.  The
    centroids start at the vectors whose seeded hash of the id comes first; with fewer vectors there are
    fewer clusters.  Repeated ids count as rows of their own; a null id is hashed as an empty one.
    """
    x = stored(coefficients(vectors))
    order = F.sha2(F.concat_ws("", F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    starts = x.orderBy(order, "coefficients").limit(clusters).select("coefficients").collect()
    centroids = np.array([r.coefficients for r in starts], np.int64).reshape(-1, DIMENSIONS)
    if not len(centroids):
        return x.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")), []
    for _ in range(rounds):
        centroids = _means(x, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [nearest(chunk, centroids) for chunk in _chunks(batch)]
            if found:
                best, distance = (np.concatenate(f) for f in zip(*found, strict=True))
                columns = [batch.column("vec_id"), pa.array(best.astype(np.int32)), pa.array(distance // DIMENSIONS)]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    natural = np.empty_like(centroids)
    natural[:, _COARSE_FIRST] = centroids
    id_type = x.schema["vec_id"].dataType.simpleString()
    assigned = x.mapInArrow(assign, f"vec_id {id_type}, cluster int, distance bigint")
    return assigned, (transform(natural) // DIMENSIONS).tolist()


def clustered_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every embedding, with the inertia of its cluster and of all, and a digest of its centroid."""
    assigned, centroids = cluster_vectors(read(spark, root, "embeddings"))
    assigned = stored(assigned)
    named = spark.createDataFrame(list(enumerate(centroids)), "cluster int, centroid array<bigint>")
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = inertia.agg(F.sum("cluster_inertia")).first()[0]
    facts = inertia.join(named, "cluster").select("cluster", "cluster_inertia", F.lit(total).cast("bigint").alias("inertia"), digest.alias("centroid_sha256"))
    return assigned.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
