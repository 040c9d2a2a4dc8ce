"""Removing lines that repeat, or nearly repeat, an earlier line anywhere in the corpus.

Two lines are near when one word inserted, deleted or replaced turns one into the
other.  A deletion-neighbourhood join finds them: each line is written with a gap for
each word that may be missing or different, and the gapped forms are hashed.  A line is
compared, word by word, with the earliest line of an equal form only.  That one is found
by an aggregate, so no pairs are made however often a line occurs.

Gapped forms are needed only where a partner can exist.  One edit leaves one half of a
line intact, so lines that share no half with another line are left out, and a line
that shares its left half gets gaps only in the right one.

Texts meet other rows twice: for the lines to write with gaps, and for the lines to remove.
Both lists grow with the corpus, so these are merge joins at every size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmark.llm.common import read, stored

_GONE = "removed by line dedup"  # a column that no table has
MIN_WORDS = 5  # of lines that may differ; one edit in five words is a similarity of 0.8
_HASH = ["h1", "h2"]
_SHORTER = ["h3", "h4"]  # the halves of the line seen as one word shorter


def _words(line: Column) -> Column:
    return F.array_remove(F.split(line, " "), "")


def _halves(words: Column) -> Column:
    """Keys of a line's halves, seen as a line of its length and of one word less.

    The first two keys together name the line.
    """

    def pair(length: Column, shorter: int) -> list[Column]:
        cut = F.floor(length / 2).cast("int")
        rest = length - cut
        sides = F.slice(words, 1, cut), F.slice(words, F.size(words) - rest + 1, rest)
        return [
            F.struct(
                F.xxhash64(F.lit(side), length, half).alias("half"), F.lit(shorter).alias("shorter"), F.lit(side).alias("side")
            )
            for side, half in enumerate(sides)
        ]

    return F.array(*pair(F.size(words), 0), *pair(F.size(words) - 1, 1))


def _running(df: DataFrame, values: str, out: str) -> DataFrame:
    """Add ``out``: XOR of all ``values`` before each place, and of all of them at the end.

    It is made of blocks as long as the square root of the whole, which keeps very long
    lines cheap.
    """
    zero = F.array(F.lit(0).cast("bigint"))
    add = lambda done, v: F.concat(done, F.array(F.element_at(done, -1).bitwiseXOR(v)))
    n = F.size(values)
    df = df.withColumn("block", F.ceil(F.sqrt(n)).cast("int"))
    blocks = F.transform(
        F.sequence(F.lit(0), F.floor(n / F.col("block")).cast("int")),
        lambda k: F.aggregate(F.slice(values, k * F.col("block") + 1, F.col("block")), zero, add),
    )
    df = df.withColumn("blocks", blocks)
    starts = F.slice(F.aggregate(F.transform("blocks", lambda b: F.element_at(b, -1)), zero, add), 1, F.size("blocks"))
    shifted = lambda b, start: F.transform(F.slice(b, 1, F.col("block")), lambda v: v.bitwiseXOR(start))
    return df.withColumn(out, F.flatten(F.zip_with("blocks", starts, shifted))).drop("block", "blocks")


def _gapped(lines: DataFrame) -> DataFrame:
    """Hashes of the gapped forms of each line, outside the halves it shares.

    ``lines`` has the line's hashes and first place, its ``words`` and its ``shared`` halves.

    A gap stands either for a word of the line or for one it lacks.  The words before a
    gap are hashed with their place from the start, those after it with their place
    from the end, so a form costs the same for lines of any length.
    """
    rows = lines.withColumn("a", F.transform("words", lambda w, j: F.xxhash64(w, j)))
    rows = rows.withColumn("b", F.transform("words", lambda w, j: F.xxhash64(F.lit(-1), w, F.size("words") - j)))
    rows = _running(_running(rows, "a", "before"), "b", "after").withColumn("all", F.element_at("after", -1))

    def form(gap: Column, filled: int) -> Column:
        rest = F.get(F.col("after"), gap + filled).bitwiseXOR(F.col("all"))
        return F.xxhash64(F.size("words") + (1 - filled), gap, F.get(F.col("before"), gap), rest)

    def forms(shared: Column) -> Column:
        length = F.size("words") - shared["shorter"]
        cut = F.floor(length / 2).cast("int")
        first = F.when(shared["side"] == 0, cut).otherwise(0)
        last = F.when(shared["side"] == 0, F.size("words")).otherwise(cut + shared["shorter"])
        filled = F.when(last > first, F.transform(F.sequence(first, last - 1), lambda g: form(g, 1)))
        lacking = F.when(shared["shorter"] == 0, F.transform(F.sequence(first, last), lambda g: form(g, 0)))
        none = F.array().cast("array<bigint>")
        return F.concat(F.coalesce(filled, none), F.coalesce(lacking, none))

    found = F.array_distinct(F.flatten(F.transform("shared", forms)))
    return rows.select(*_HASH, "first", F.explode(found).alias("form"))


def _within_one_edit(a: Column, b: Column) -> Column:
    """Whether at most one word inserted, deleted or replaced turns one array of words into the other."""
    differ = F.array_position(F.zip_with(a, b, lambda x, y: ~x.eqNullSafe(y)), True).cast("int")
    rest = lambda words, skip: F.slice(words, F.greatest(differ, F.lit(1)) + skip, F.size(words))
    return (differ == 0) | (rest(a, 1) == rest(b, 1)) | (rest(a, 1) == rest(b, 0)) | (rest(a, 0) == rest(b, 1))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Places of the lines of ``docs`` (doc_id, text) that repeat an earlier line.

    Returns ``doc_id``, ``at`` (line number from 0) and ``near``: false for an equal
    line, true for one within one edit.  Earlier means a smaller doc_id, then a smaller
    line number; a null id comes first.  All lines are judged on the input, so a line
    may go because of one that goes itself.  Words end at spaces, of which the number does not count.
    Equal lines repeat each other from one word on; under five words, an edit makes another
    line.  Rows that share a doc_id are taken as one document: equal lines at the same place
    do not repeat each other.
    """
    lines = stored(
        docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("at", "line"))
        # A filter after the split would make the optimizer split each line twice.
        .select("doc_id", "at", F.explode(F.filter(F.array(_words(F.col("line"))), lambda w: F.size(w) > 0)).alias("words"))
        .select("doc_id", "at", (F.size("words") >= MIN_WORDS).alias("long"), _halves(F.col("words")).alias("halves"))
        .select(
            "doc_id",
            "at",
            *(F.get("halves", F.lit(i))["half"].alias(h) for i, h in enumerate(_HASH)),
            *(F.when(F.col("long"), F.get("halves", F.lit(i + 2))["half"]).alias(h) for i, h in enumerate(_SHORTER)),
        )
    )
    distinct = stored(
        lines.groupBy(*_HASH).agg(
            F.min(F.struct("doc_id", "at")).alias("first"), F.count("*").alias("n"), *(F.max(h).alias(h) for h in _SHORTER)
        )
    )
    # Only lines long enough to have near ones have the shorter halves.  These rows are many, so they are kept narrow.
    halves = distinct.dropna(subset=_SHORTER).select(
        "first.*", F.xxhash64(*_HASH).alias("name"), F.posexplode(F.array(*_HASH, *_SHORTER)).alias("kind", "half")
    )
    common = halves.groupBy("half").count().filter("count > 1").select("half")
    side = F.struct(F.floor(F.col("kind") / 2).cast("int").alias("shorter"), (F.col("kind") % 2).alias("side"))
    wanted = (
        halves.join(common, "half")
        .select(F.col("doc_id").alias("first_id"), "at", "name", side.alias("side"))
        .repartition("first_id")  # serves both groupings
        .groupBy("first_id", "at", "name")
        .agg(F.collect_set("side").alias("shared"))
        .groupBy("first_id")
        .agg(F.collect_list(F.struct("at", "name", "shared")).alias("found"))
    )
    # The lines are picked before the explode, which would copy the whole text for each of them.
    line = lambda s: F.when(s["at"] < F.size("lines"), F.get("lines", s["at"]))
    picked = F.transform("found", lambda s: F.struct(*(s[c].alias(c) for c in ("at", "name", "shared")), line(s).alias("line")))
    texts = (
        docs.select("doc_id", "text").join(wanted.hint("merge"), docs["doc_id"].eqNullSafe(wanted["first_id"]))
        .select("doc_id", "found", F.split("text", "\n").alias("lines"))
        .select("doc_id", F.inline(picked))
        .select("doc_id", "at", "name", "shared", F.explode(F.array(_words(F.col("line")))).alias("words"))
        .select("*", _halves(F.col("words")).alias("halves"))
        .select(
            *(F.get("halves", F.lit(i))["half"].alias(h) for i, h in enumerate(_HASH)),
            F.struct("doc_id", "at").alias("first"), "name", "shared", "words",
        )
    )
    # Another row with the same doc_id may hold another line at this place.
    texts = stored(texts.filter(F.xxhash64(*_HASH) == F.col("name")).drop("name"))
    forms = stored(_gapped(texts))
    earliest = forms.groupBy("form").agg(F.min(F.struct("first", *_HASH)).alias("earliest"), F.count("*").alias("n")).filter("n > 1")
    pairs = stored(forms.join(earliest.drop("n"), "form").filter("earliest.first < first").select(*_HASH, "earliest").distinct())
    named = texts.select(F.struct("first", *_HASH).alias("earliest"), F.col("words").alias("earlier"))
    near = (
        pairs.join(named, "earliest")
        .join(texts.select(*_HASH, "words"), _HASH)
        .filter(_within_one_edit(F.col("words"), F.col("earlier")))
        .select(*_HASH)
        .distinct()
        .withColumn("near", F.lit(True))
    )
    marked = distinct.select(*_HASH, "first", "n").join(near, _HASH, "left").filter("n > 1 or near")
    place = F.struct("doc_id", "at")
    return (
        lines.select("doc_id", "at", *_HASH)
        .join(stored(marked.drop("n")), _HASH)
        .filter(F.col("near") | (place != F.col("first")))
        .select("doc_id", "at", (place == F.col("first")).alias("near"))
    )


def dedupe_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text`` less its repeated lines, and ``lines_removed`` and ``near_removed``, their counts.

    All rows and columns stay; columns named like the two counts are replaced.  A text that
    loses no line is unchanged, null included.
    """
    removed = stored(
        repeated_lines(docs)
        .groupBy("doc_id")
        .agg(F.collect_set("at").alias("at"), F.countDistinct(F.when(F.col("near"), F.col("at"))).cast("bigint").alias("near"))
        .select(F.struct("doc_id", "at", "near").alias(_GONE))
    )
    gone = F.col(_GONE)
    kept = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains(gone["at"], i))
    return (
        docs.join(removed.hint("merge"), docs["doc_id"].eqNullSafe(gone["doc_id"]), "left")
        .withColumn("text", F.when(gone.isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))
        .withColumn("lines_removed", F.coalesce(F.size(gone["at"]), F.lit(0)).cast("bigint"))
        .withColumn("near_removed", F.coalesce(gone["near"], F.lit(0)).cast("bigint"))
        .drop(_GONE)
    )


def deduped_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that occur earlier in the corpus."""
    return dedupe_lines(read(spark, root, "documents").select("doc_id", "text"))
