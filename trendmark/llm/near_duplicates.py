"""Near-duplicate documents by an n-gram Jaccard join over signature trees.

The join is exact.  Three steps narrow down where links can be:

1. Each text's shingles are dealt into more parts than the shingles by which two linked
   texts can differ, so linked texts have several parts in common.  Texts that share enough
   parts with others form clusters.  A passage that many documents quote fills a part of each
   now and then, but too few to chain them into one cluster that grows with the corpus.
2. The texts of a cluster are dealt into nodes of bounded size by length class.  Only
   nodes of neighbouring classes can hold links; each such pair of nodes is one task.
3. In a task, a tree of nodes carries the OR of its texts' shingle bitmaps, with the most
   shingles that one text has at each bit, and their size range.  Two trees are walked together;
   a pair of nodes is left as soon as the largest possible overlap is too small, or when
   all their texts are connected already.  What remains is compared by exact shingles.

Tasks return a spanning forest of their links, never all pairs, and the components
follow from those.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendmark.llm.common import SHINGLE_WORDS, SIMILARITY, read, small, stored
from trendmark.llm.components import components

PERCENT = round(100 * SIMILARITY)
NODE_SHINGLES = 1 << 20  # shingles in one node of a cluster, 8 MB
_LEAF = 32
_MIX = np.uint64(0x9E3779B97F4A7C15)
_NEEDED = 0xFFFF  # the bits of a part's key that hold how many keys linked texts share


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def shingle_set(text: str | None, n: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of the distinct runs of n words; fewer words make one run, none make an empty set.

    A to Z are lower-cased; words end at ASCII blanks.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = min(n, len(words))
    runs = np.full(len(h) - n + 1, n, np.uint64)
    for k in range(n):
        runs = _mixed(runs * _MIX + h[k : len(h) - n + 1 + k])
    return np.unique(runs)


def part_keys(shingles: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Keys of a set's parts; any two sets of this similarity share as many as the low bits of those keys say.

    Lengths fall into classes as wide as two linked sets can differ; a set is dealt out
    once for partners of its own and the next longer class, and once for the one below.
    There are a quarter more parts than two linked sets can differ in, so they agree on that many
    at least.  Half as many are left out, those with the fewest shingles: equal parts stand in the same
    order in both sets, so the other half of the equal ones still meet.
    """
    share, keys = percent / 100, []
    own = _length_class(len(shingles), percent)
    for lower in (own - 1, own):
        longest = share ** -(lower + 1)
        differ = math.floor((1 - share) / (1 + share) * longest * (1 + 1 / share) + 1e-6)
        more = (differ + 1) // 4
        count, left_out = differ + 1 + more, (more + 1) // 2
        part = (shingles % np.uint64(count)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        held = np.bincount(part, minlength=count)
        sums = np.concatenate([[np.uint64(0)], np.cumsum(_mixed(shingles[order] * _MIX), dtype=np.uint64)])
        ends = np.cumsum(held)
        of_part = sums[ends] - sums[ends - held]
        salted = _mixed(of_part + _MIX * (np.arange(count, dtype=np.uint64) + np.uint64((lower + 2) << 32)))
        kept = np.lexsort((salted, held))[left_out:]
        needed = min(1 + more - left_out, _NEEDED)
        keys.append(salted[kept] & np.uint64(~_NEEDED & (1 << 64) - 1) | np.uint64(needed))
    return np.concatenate(keys)


def _length_class(n: int, percent: int) -> int:
    return math.floor(math.log(n) / -math.log(percent / 100) + 1e-9)


class _Forest:
    """Union-find over the texts of a task."""

    def __init__(self, n: int):
        self.up = np.arange(n)

    def root(self, i: int) -> int:
        while self.up[i] != i:
            self.up[i] = self.up[self.up[i]]
            i = self.up[i]
        return i

    def roots(self, lo: int, hi: int) -> np.ndarray:
        found = self.up[lo:hi]
        while (self.up[found] != found).any():
            found = self.up[found]
        return found


def linked(sets: list[np.ndarray], percent: int = PERCENT) -> list[tuple[int, int]]:
    """A spanning forest of the links between sets, as pairs of positions.

    In order of length class and lowest shingle, similar sets mostly stand side by side, so nodes hold few shingles.
    """
    order = sorted(range(len(sets)), key=lambda i: (_length_class(len(sets[i]), percent), int(sets[i][0])))
    sets = [sets[i] for i in order]
    sizes = np.array([len(s) for s in sets])
    bits = max(256, 1 << min(16, int(np.median(sizes) * 4).bit_length()))
    places = [((s >> np.uint64(20)) % np.uint64(bits)).view(np.int64) for s in sets]
    maps = np.zeros((len(sets), bits // 64), np.uint64)
    for row, at in zip(maps, places, strict=True):
        flat = np.zeros(bits, bool)
        flat[at] = True
        row[:] = np.packbits(flat).view(np.uint64)
    doubled = sizes - np.bitwise_count(maps).sum(axis=1, dtype=np.int64)  # shingles beyond the first at their bits
    forest, links, nodes = _Forest(len(sets)), [], {}

    def halves(lo: int, hi: int) -> list[tuple[int, int]]:
        return [(lo, hi)] if hi - lo <= _LEAF else [(lo, (lo + hi) // 2), ((lo + hi) // 2, hi)]

    def node(lo: int, hi: int) -> tuple[np.ndarray, int, int]:
        """The most shingles that one text of the node has at each bit, and the node's smallest and largest size."""
        if (lo, hi) not in nodes:
            if hi - lo > _LEAF:
                most = np.maximum(*(node(*half)[0] for half in halves(lo, hi)))
            else:
                most = np.zeros(bits, np.uint16)
                for at in places[lo:hi]:
                    np.maximum(most, np.bincount(at, minlength=bits).astype(np.uint16), out=most)
            nodes[lo, hi] = most, int(sizes[lo:hi].min()), int(sizes[lo:hi].max())
        return nodes[lo, hi]

    def close(a: tuple[int, int], b: tuple[int, int]) -> np.ndarray:
        """Pairs of texts of two leaves whose bitmaps leave room for a link."""
        x, y = slice(*a), slice(*b)
        both = np.bitwise_count(maps[x, None] & maps[None, y]).sum(axis=2, dtype=np.int64)
        both += np.minimum(doubled[x, None], doubled[None, y])
        return np.argwhere((100 + percent) * both >= percent * (sizes[x, None] + sizes[None, y])) + [a[0], b[0]]

    def walk(a: tuple[int, int], b: tuple[int, int]) -> None:
        together = np.concatenate([forest.roots(*a), forest.roots(*b)])
        if (together == together[0]).all():
            return
        if a != b:
            (most, smallest, largest), (other_most, other_smallest, other_largest) = node(*a), node(*b)
            if 100 * largest < percent * other_smallest or 100 * other_largest < percent * smallest:
                return
            overlap = np.minimum(most, other_most).sum(dtype=np.int64)
            if (100 + percent) * overlap < percent * (smallest + other_smallest):
                return
        if a[1] - a[0] > _LEAF or b[1] - b[0] > _LEAF:
            for x in halves(*a):
                for y in halves(*b):
                    if x <= y:
                        walk(x, y)
            return
        for i, j in close(a, b):
            if i < j and (p := forest.root(i)) != (q := forest.root(j)):
                both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * both >= percent * (sizes[i] + sizes[j] - both):
                    forest.up[max(p, q)] = min(p, q)
                    links.append((order[i], order[j]))

    if len(sets) > 1:
        walk((0, len(sets)), (0, len(sets)))
    return links


def _keys(batches: Iterator[pd.DataFrame], n: int, percent: int) -> Iterator[pd.DataFrame]:
    none = np.empty(0, np.uint64)
    for batch in batches:
        for lo in range(0, len(batch), 500):
            some = batch.iloc[lo : lo + 500]
            keys = [part_keys(s, percent) if len(s) else none for s in (shingle_set(t, n) for t in some["text"])]
            texts = np.repeat(some["text_id"].to_numpy(), [len(k) for k in keys])
            yield pd.DataFrame({"text_id": texts, "key": np.concatenate([none, *keys]).view(np.int64)})


def _repeated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of rows in order of key, those whose key other rows have too."""
    last, given = None, False  # the last row so far, and whether it was returned
    for batch in batches:
        if len(batch):
            rows = pd.concat([last, batch], ignore_index=True)
            equal = rows["key"].to_numpy()[1:] == rows["key"].to_numpy()[:-1]
            wanted = np.append(equal, False) | np.append(False, equal)
            last, last_given = rows.iloc[-1:], bool(wanted[-1])
            wanted[0] &= not given
            given = last_given
            yield rows[wanted]


def _shared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """From rows in order of key, links of each text to the first one with the same key."""
    last_key, first = None, 0
    for batch in batches:
        keys, texts = batch["key"].to_numpy(), batch["text_id"].to_numpy()
        starts = np.concatenate([[last_key is None or keys[0] != last_key], keys[1:] != keys[:-1]]) if len(keys) else []
        at = np.maximum.accumulate(np.where(starts, np.arange(len(keys)), -1))
        firsts = np.where(at >= 0, texts[at], first)
        other = firsts != texts
        yield pd.DataFrame({"a": texts[other], "b": firsts[other]}).drop_duplicates()
        if len(keys):
            last_key, first = keys[-1], firsts[-1]


def _sets(batches: Iterator[pd.DataFrame], n: int, percent: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lo in range(0, len(batch), 500):
            some = batch.iloc[lo : lo + 500]
            sets = [shingle_set(t, n) for t in some["text"]]
            yield pd.DataFrame({
                "cluster": some["cluster"], "text_id": some["text_id"], "n": [len(s) for s in sets],
                "class": [_length_class(len(s), percent) for s in sets], "shingles": [s.tobytes() for s in sets],
            })


def _link_task(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    out = []
    for _, cluster in rows.drop_duplicates("text_id").groupby("cluster"):
        texts = cluster["text_id"].to_numpy()
        found = linked([np.frombuffer(s, np.uint64) for s in cluster["shingles"]], percent)
        out += [(texts[i], texts[j]) for i, j in found]
    return pd.DataFrame(out, columns=["a", "b"], dtype="int64")


def _tasks(sets: DataFrame) -> DataFrame:
    """Rows of ``sets`` with the ``task`` that compares them; rows of large clusters belong to several."""
    per_class = sets.groupBy("cluster", "class").agg(F.sum("n").alias("n"))
    whole = per_class.groupBy("cluster").agg(F.sum("n").alias("all"))
    total = sets.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    packs = total // NODE_SHINGLES + sets.sparkSession.sparkContext.defaultParallelism
    nodes = stored(
        per_class.join(whole, "cluster").select("cluster", "class", "all", F.ceil(F.col("n") / NODE_SHINGLES).cast("int").alias("nodes"))
    )
    rows = sets.join(nodes, ["cluster", "class"])
    little = rows.filter(F.col("all") <= NODE_SHINGLES).withColumn(
        "task", F.struct(F.lit(0).alias("of"), F.pmod(F.xxhash64("cluster"), F.lit(packs)).alias("class"), F.lit(0).alias("x"), F.lit(0).alias("y"))
    )
    # A task compares node x of a class with node y of the same or the next class.
    neighbours = nodes.select("cluster", (F.col("class") - 1).alias("class"), F.col("nodes").alias("longer")).unionByName(
        nodes.select("cluster", (F.col("class") + 1).alias("class"), F.col("nodes").alias("shorter")), allowMissingColumns=True
    ).groupBy("cluster", "class").agg(F.max("longer").alias("longer"), F.max("shorter").alias("shorter"))
    own = F.pmod(F.xxhash64("text_id"), F.col("nodes")).cast("int")
    named = lambda of, cls, x, y: F.struct(F.lit(of).alias("of"), cls.cast("bigint").alias("class"), x.alias("x"), y.alias("y"))
    upto = lambda n: F.sequence(F.lit(0), n - 1)
    none = F.array().cast("array<struct<of:int,class:bigint,x:int,y:int>>")
    within = F.transform(upto(F.col("nodes")), lambda k: named(1, F.col("class"), F.least(own, k), F.greatest(own, k)))
    above = F.coalesce(F.transform(upto(F.col("longer")), lambda k: named(2, F.col("class"), own, k)), none)
    below = F.coalesce(F.transform(upto(F.col("shorter")), lambda k: named(2, F.col("class") - 1, k, own)), none)
    big = rows.filter(F.col("all") > NODE_SHINGLES).join(neighbours, ["cluster", "class"], "left")
    big = big.withColumn("task", F.explode(F.array_distinct(F.concat(within, above, below))))
    keep = ["task", "cluster", "text_id", "shingles"]
    big_key = F.when(F.col("task.of") > 0, F.col("cluster"))
    return little.select(keep).unionByName(big.select(keep)).withColumn("of_cluster", big_key)


def _candidates(keyed: DataFrame) -> DataFrame:
    """Rows of ``keyed`` (text_id, key) of texts that share enough keys with others to be linked."""
    by_key = lambda rows: rows.repartition("key").sortWithinPartitions("key")
    shared = by_key(keyed).mapInPandas(_repeated, "text_id bigint, key bigint")
    needed = F.col("key").bitwiseAND(F.lit(_NEEDED))
    found = F.count("*").over(Window.partitionBy("text_id", needed))
    return by_key(shared.withColumn("found", found).filter(F.col("found") >= needed).drop("found"))


def near_duplicates(docs: DataFrame, n: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of ``percent`` or more over their n-word shingles.

    Takes ``docs`` (doc_id, text); returns ``doc_id``, ``n_shingles`` and ``component_id``,
    the smallest doc_id that links lead to, one row per row.  Texts without words link
    with nothing, each its own component.  Rows with a null id take part, but never name
    a component unless all its rows lack one.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_id", F.xxhash64("text"))
    texts = stored(rows.groupBy("text_id").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("rows")))
    copied = small(stored(texts.filter("rows > 1").select("text_id", "first_id")))
    one = rows.join(copied, "text_id", "left").filter("first_id is null or first_id = doc_id").select("text_id", "text")
    # The keys take more room than the texts, so they are shuffled once and never stored.
    keyed = one.mapInPandas(lambda batches: _keys(batches, n, percent), "text_id bigint, key bigint")
    clusters = stored(components(_candidates(keyed).mapInPandas(_shared, "a bigint, b bigint")).withColumnRenamed("root", "cluster"))
    members = clusters.join(texts, clusters["node"] == texts["text_id"]).select(F.col("text_id").alias("node"), "first_id", "cluster")
    members = small(stored(members))
    wanted = rows.join(members, (rows["text_id"] == members["node"]) & rows["doc_id"].eqNullSafe(members["first_id"]))
    sets = stored(
        wanted.select("cluster", "text_id", "text").mapInPandas(
            lambda batches: _sets(batches, n, percent), "cluster bigint, text_id bigint, n bigint, class int, shingles binary"
        )
    )
    links = _tasks(sets).groupBy("task", "of_cluster").applyInPandas(lambda rows: _link_task(rows, percent), "a bigint, b bigint")
    groups = components(links)
    named = texts.join(groups, texts["text_id"] == groups["node"], "left").withColumn("root", F.coalesce("root", "text_id"))
    lowest = named.groupBy("root").agg(F.min("first_id").alias("component_id"), F.sum("rows").alias("rows"))
    joined = stored(named.select("text_id", "root").join(lowest.filter("rows > 1"), "root").select("text_id", "component_id"))

    @F.pandas_udf("bigint")
    def count(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: len(shingle_set(text, n)))

    worded = F.col("text").rlike(r"[^\x20\x09-\x0D]")
    each = rows.select("doc_id", "text_id", worded.alias("worded"), count("text").alias("n_shingles"))
    found = F.when(F.col("worded"), F.col("component_id"))
    return each.join(joined, "text_id", "left").select("doc_id", "n_shingles", F.coalesce(found, "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document, the smallest doc_id, of each group; all columns stay.

    Rows that share that doc_id are one document and all stay, as do rows without an id.
    """
    others = near_duplicates(docs).filter("component_id != doc_id").select(F.col("doc_id").alias("other_id")).distinct()
    others = small(stored(others))
    return docs.join(others, docs["doc_id"] == others["other_id"], "left_anti")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document, by four-word shingles and a similarity of 0.85."""
    return near_duplicates(read(spark, root, "documents"), n=4, percent=85)
