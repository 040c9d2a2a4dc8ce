"""Removing passages that occur earlier in the corpus, by distributed suffix arrays.

A passage of ``LENGTH`` bytes is a repeat if the same bytes also start earlier.  The
suffixes that can be equal that far are first brought together: every string of
``LENGTH`` bytes has an anchor, the run of ``_GRAM`` bytes in it with the lowest hash, so
equal strings have equal anchors.  Neighbouring strings with one anchor travel as one
segment, and anchors that occur once are left out.

A phrase shorter than ``LENGTH`` that stands in many texts gives one anchor to segments
that all differ.  Where these exceed a task, their strings get anchors of longer runs,
which equal strings share as well, until the phrase no longer covers an anchor.  At the
latest that is the whole string.

Each task then builds the suffix array of its segments by difference cover: it sorts the
triples at two of three positions, recurses on their names, merges the remaining
suffixes, and compares the prefixes of neighbours.  Equal segments are merged before
that, so a passage in a third of all documents reaches a task once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmark.llm.common import read, small, stored

LENGTH = 100
TASK_BYTES = 1_500_000  # bytes in one suffix array, on average, and at most those of one anchor
_GRAM = 32
_JOINED = 128  # with the starts of one anchor below 256, so that a run's length fits a byte
_PLACE = (1 << 24) - 1
_PIECE = 1 << 23
_SEGMENT = "key bigint, order_id bigint, text_id bigint, start bigint, segment binary"
_TABLE = np.random.default_rng(1).integers(0, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def _steps(width: int) -> list[int]:
    """Shifts that widen a window from one place to ``width``, each at most doubling it."""
    steps = []
    while (done := 1 + sum(steps)) < width:
        steps.append(min(done, width - done))
    return steps


def _joined(keys: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which runs of starts to begin anew; the others join the run before, which has the same anchor.

    In a row of one repeated byte every start has an anchor of its own, equal to the one before.  Such runs are cut
    about every ``_JOINED`` starts.  The second is never joined, so the anchor still counts as repeated.
    """
    new = np.concatenate([[True], keys[1:] != keys[:-1]])
    first = np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))
    part = (starts - starts[first]) // _JOINED
    return new | np.concatenate([[True], new[:-1] | (part[1:] != part[:-1])])


def anchored(data: np.ndarray, gram: int = _GRAM) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of string starts with one anchor of ``gram`` bytes: hash of the anchor, first start, number of starts."""
    found = []
    for at in range(0, max(0, len(data) - LENGTH + 1), _PIECE):
        h = _TABLE[data[at : at + _PIECE + LENGTH - 1]]
        for step in _steps(gram):
            h = (h[:-step] * np.uint64(0x9E3779B97F4A7C15)) ^ (h[step:] + (h[step:] >> np.uint64(29)))
            h = h * np.uint64(0xBF58476D1CE4E5B9)
            h ^= h >> np.uint64(32)
        low = (h & ~np.uint64(_PLACE)) | np.arange(len(h), dtype=np.uint64)
        for step in _steps(LENGTH - gram + 1):
            low = np.minimum(low[:-step], low[step:])
        starts = np.nonzero(np.concatenate([[True], low[1:] != low[:-1]]))[0]
        keys = h[(low[starts] & np.uint64(_PLACE)).astype(np.int64)].view(np.int64)
        if gram < LENGTH:
            begin = _joined(keys, starts)
            keys, starts = keys[begin], starts[begin]
        found.append((keys, starts + at, np.diff(np.append(starts, len(low)))))
    none = np.empty(0, np.int64)
    return tuple(map(np.concatenate, zip(*found, strict=True))) if found else (none, none, none)


def suffix_array(s: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``s``, positive numbers, in order (difference cover modulo 3)."""
    n = len(s)
    if n < 8:
        return np.array(sorted(range(n), key=lambda i: tuple(s[i:])), np.int64)
    s = np.concatenate([s, np.zeros(3, np.int64)])
    base = int(s.max()) + 1
    ones, twos = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sample = np.concatenate([ones, twos])
    top = len(sample) + 1
    pairs = s[:-1] * base + s[1:]
    if base * base * max(base, top) >= 1 << 63:  # names keep the packed numbers in range
        pairs = np.unique(pairs, return_inverse=True)[1]
    triples = pairs[sample] * base + s[sample + 2]
    order = np.argsort(triples, kind="stable")
    sorted_triples = triples[order]
    names = np.empty(len(sample), np.int64)
    names[order] = np.cumsum(np.concatenate([[True], sorted_triples[1:] != sorted_triples[:-1]]))
    del triples, sorted_triples  # not held while the names are sorted
    if names.max() < len(sample):
        del order
        order = suffix_array(names)
    rank = np.zeros(n + 4, np.int64)
    rank[sample[order]] = np.arange(1, len(sample) + 1)
    rest = np.arange(0, n, 3)
    keys = s[rest] * top + rank[rest + 1]
    by_key = np.argsort(keys, kind="stable")
    rest, keys = rest[by_key], keys[by_key]
    ranked = sample[order]
    ranked = ranked[ranked < n]
    one, two = ranked[ranked % 3 == 1], ranked[ranked % 3 == 2]
    before = np.searchsorted(s[one] * top + rank[one + 1], keys)
    pair = lambda i: pairs[i] * top + rank[i + 2]
    before += np.searchsorted(pair(two), pair(rest))
    out, at = np.empty(n, np.int64), np.arange(len(rest)) + before
    held = np.zeros(n, bool)
    held[at] = True
    out[at], out[~held] = rest, ranked
    return out


def later_starts(segments: list[bytes], places: np.ndarray) -> list[np.ndarray]:
    """For each segment whether each of its strings also starts at a lower place.

    ``places`` are the places of the segments' first bytes.
    """
    sizes = np.array([len(x) for x in segments])
    text = np.frombuffer(b"".join(segments), np.uint8)
    ends = np.cumsum(sizes)
    order = suffix_array(text.astype(np.int64) + 1)
    segment = np.repeat(np.arange(len(sizes)), sizes)
    offset = np.arange(len(text)) - (ends - sizes)[segment]
    order = order[offset[order] <= sizes[segment[order]] - LENGTH]
    strings = np.lib.stride_tricks.sliding_window_view(text, LENGTH)
    same = np.zeros(len(order), bool)
    for lo in range(1, len(order), 50_000):
        part = slice(lo, lo + 50_000)
        same[part] = (strings[order[part]] == strings[order[lo - 1 : lo - 1 + len(order[part])]]).all(axis=1)
    place = places[segment[order]] + offset[order]
    groups = np.nonzero(~same)[0]
    first = np.repeat(np.minimum.reduceat(place, groups), np.diff(np.append(groups, len(order))))
    late = np.zeros(len(text), bool)
    late[order] = place > first
    return [late[end - size : end - LENGTH + 1] for end, size in zip(ends, sizes, strict=True)]


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def _anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lo in range(0, len(batch), 500):
            some = batch.iloc[lo : lo + 500]
            found = [anchored(_bytes(t)) for t in some["text"]]
            keys, starts, counts = map(np.concatenate, zip(*found, strict=True))
            ids = np.repeat(some["text_id"].to_numpy(), [len(f[0]) for f in found])
            yield pd.DataFrame({"key": keys, "text_id": ids, "run": (starts << 8) | counts})


def _repeated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """From rows in order of key, those whose key occurs more than once."""
    held, known = None, False  # the last row waits for the next batch; known: it repeats the row before
    for batch in batches:
        batch = batch if held is None else pd.concat([held, batch])
        if not len(batch):
            continue
        keys = batch["key"].to_numpy()
        same = np.concatenate([[known], keys[1:] == keys[:-1]])
        keep = same | np.append(same[1:], False)
        held, known = batch.iloc[-1:], bool(same[-1])
        yield batch[:-1][keep[:-1]]
    if held is not None and known:
        yield held


def _segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lo in range(0, len(batch), 200):
            some = batch.iloc[lo : lo + 200]
            cut = []
            for text, runs in zip(some["text"], some["runs"], strict=True):
                data, starts = _bytes(text).tobytes(), runs >> 8
                ends = starts + (runs & 255) + LENGTH - 1
                cut += [data[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
            counts = some["runs"].map(len)
            yield pd.DataFrame({
                "key": np.concatenate(list(some["keys"])),
                "order_id": np.repeat(some["first_id"].to_numpy(), counts),
                "text_id": np.repeat(some["text_id"].to_numpy(), counts),
                "start": np.concatenate(list(some["runs"])) >> 8,
                "segment": cut,
            })


def _split(batches: Iterator[pd.DataFrame], gram: int) -> Iterator[pd.DataFrame]:
    """The segments cut into those of longer anchors."""
    for batch in batches:
        for lo in range(0, len(batch), 1000):
            some = batch.iloc[lo : lo + 1000]
            found = [anchored(np.frombuffer(x, np.uint8), gram) for x in some["segment"]]
            counts = [len(f[0]) for f in found]
            keys, starts, sizes = map(np.concatenate, zip(*found, strict=True))
            ends = starts + sizes + LENGTH - 1
            wholes = np.repeat(some["segment"].to_numpy(), counts)
            yield pd.DataFrame({
                "key": keys,
                "order_id": np.repeat(some["order_id"].to_numpy(), counts),
                "text_id": np.repeat(some["text_id"].to_numpy(), counts),
                "start": np.repeat(some["start"].to_numpy(), counts) + starts,
                "segment": [x[a:b] for x, a, b in zip(wholes, starts.tolist(), ends.tolist(), strict=True)],
            })


def _late_task(rows: pd.DataFrame) -> pd.DataFrame:
    """Ranges of bytes to remove from the first occurrence of each distinct segment."""
    texts = pd.MultiIndex.from_frame(rows[["order_id", "text_id"]])
    rank = pd.Series(np.arange(len(order := texts.unique().sort_values())), index=order)[texts].to_numpy()
    places = (rank.astype(np.int64) << 32) + rows["start"].to_numpy()
    out = []
    for text_id, start, late in zip(rows["text_id"], rows["start"], later_starts(list(rows["segment"]), places), strict=True):
        edges = np.flatnonzero(np.diff(np.concatenate([[0], late.view(np.int8), [0]])))
        out += [(text_id, start + lo, start + hi - 1 + LENGTH) for lo, hi in zip(edges[::2], edges[1::2], strict=True)]
    return pd.DataFrame(out, columns=["text_id", "lo", "hi"], dtype="int64")


def _without(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for text, copied, lo, hi in zip(batch["text"], batch["copied"], batch["lo"], batch["hi"], strict=True):
            data = _bytes(text)
            edges = np.zeros(len(data) + 1, np.int64)
            if copied and len(data) >= LENGTH:
                edges[0], edges[-1] = 1, -1
            elif lo is not None:
                np.add.at(edges, lo, 1)
                np.add.at(edges, hi, -1)
            gone = np.cumsum(edges[:-1]) > 0
            spans = int(np.count_nonzero(np.diff(np.concatenate([[0], gone.view(np.int8)])) == 1))
            out.append((len(data), int(gone.sum()), spans, data[~gone].tobytes()))
        result = pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept"])
        result.insert(0, "doc_id", batch["doc_id"].to_numpy())
        yield result


def _merged(segments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The distinct segments with their first places, and the ranges of bytes that later equal ones cover."""
    place = F.struct("order_id", "text_id", "start")
    name = [F.col("key"), F.xxhash64("segment").alias("named")]
    distinct = stored(segments.groupBy("key", "segment").agg(F.min(place).alias("first"), F.count("*").alias("n")))
    again = (
        segments.select(*name, "text_id", "start", F.length("segment").alias("size"), place.alias("place"))
        .join(distinct.filter("n > 1").select(*name, "first"), ["key", "named"])
        .filter("place != first")
        .select("text_id", F.col("start").alias("lo"), (F.col("start") + F.col("size")).alias("hi"))
    )
    return distinct, again


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Each text of ``docs`` (doc_id, text) without the passages that start earlier elsewhere.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and
    ``kept``, the remaining UTF-8 bytes, one row per row.  Earlier is a smaller doc_id, null
    first, or an earlier start in the same text; all strings are judged on the input.
    Null texts count as empty.  Texts that share a doc_id are ordered by their hash, and
    equal rows do not repeat each other.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_id", F.xxhash64("text"))
    order_id = F.coalesce("doc_id", F.lit(-(2**63)))
    texts = stored(rows.groupBy("text_id").agg(F.min(order_id).alias("first_id"), F.max(order_id).alias("last_id")))
    copied = small(stored(texts.filter("first_id != last_id").select("text_id", F.col("first_id").alias("original"))))
    marked = rows.join(copied, "text_id", "left").withColumn("copied", F.coalesce(order_id > F.col("original"), F.lit(False)))

    runs = marked.filter("not copied").select("text_id", "text").mapInPandas(_anchors, "key bigint, text_id bigint, run bigint")
    runs = runs.repartition("key").sortWithinPartitions("key", "text_id").mapInPandas(_repeated, runs.schema)
    wanted = stored(
        runs.groupBy("text_id").agg(F.collect_set(F.struct("key", "run")).alias("runs")).join(texts.select("text_id", "first_id"), "text_id")
    )
    found = rows.withColumn("first_id", order_id).join(small(wanted), ["text_id", "first_id"])
    segments = stored(
        found.select("text", "text_id", "first_id", F.col("runs.key").alias("keys"), F.col("runs.run").alias("runs")).mapInPandas(
            _segments, _SEGMENT
        )
    )
    distinct, again = _merged(segments)
    tasks, gram = [], _GRAM
    while gram < LENGTH:
        sizes = distinct.groupBy("key").agg(F.sum(F.length("segment")).alias("size"))
        wide = stored(sizes.filter(F.col("size") > TASK_BYTES).select("key"))
        if wide.isEmpty():
            break
        tasks.append(distinct.join(small(wide), "key", "left_anti"))
        gram = (gram + LENGTH + 1) // 2
        cut = distinct.join(small(wide), "key", "left_semi").select("first.*", "segment")
        cut = stored(cut.mapInPandas(partial(_split, gram=gram), _SEGMENT))
        common = cut.groupBy("key").count().filter("count > 1").select("key")
        distinct, more = _merged(cut.join(common, "key", "left_semi"))
        again = again.unionByName(more)
    if gram < LENGTH:  # else each anchor has one distinct string left
        tasks.append(distinct)
    together = reduce(DataFrame.unionByName, tasks)
    total = together.agg(F.coalesce(F.sum(F.length("segment")), F.lit(0))).first()[0]
    late = (
        together.select("first.*", "segment", F.pmod("key", F.lit(total // TASK_BYTES + 1)).alias("task"))
        .groupBy("task")
        .applyInPandas(_late_task, "text_id bigint, lo bigint, hi bigint")
    )
    ranges = late.unionByName(again).groupBy("text_id").agg(F.collect_list(F.struct("lo", "hi")).alias("ranges"))
    return (
        marked.join(small(stored(ranges)), "text_id", "left")
        .select("doc_id", "text", "copied", F.col("ranges.lo").alias("lo"), F.col("ranges.hi").alias("hi"))
        .mapInPandas(_without, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    )


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What repeats in every document, with a digest of the bytes that remain."""
    kept = remove_repeats(read(spark, root, "documents"))
    return kept.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
