"""License scanning: notices found in documents by MinHash bands over text windows.

Each document is cut into overlapping windows for every size class of template, so
that a notice lies whole in one of them.  Shingles that occur in no template cannot
count towards a match and are left out of the windows.  A template and a window that
share a MinHash band are compared by their exact shingles.

Wordings of several licenses can fit one notice, as with two versions of a license or one
that adds a condition to another.  A match gives way to a better or a longer one only if it
rests on the same shingles of the document, so different notices are all reported,
however close they stand.  Only a notice whose words a longer one close by repeats is not
reported apart.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmark.llm.common import SHINGLE_WORDS, SIMILARITY, normal_words, read, shingles, stored

# Parts of wordings that several licenses share.
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met"
)
_BSD_CONDITIONS = (
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
    "disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
    "the following disclaimer in the documentation and/or other materials provided with the distribution."
)
_BSD_NAMES = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)
_GNU = "you can redistribute it and/or modify it under the terms of the GNU"
_FSF = "as published by the Free Software Foundation, either version"

# License identifier and the wording of a notice; the fixed wordings are public.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction, including without limitation the rights to "
        "use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    ("BSD-2-Clause OR BSD-3-Clause", _BSD),
    ("BSD-2-Clause", f"{_BSD}: {_BSD_CONDITIONS}"),
    ("BSD-3-Clause", f"{_BSD}: {_BSD_CONDITIONS} {_BSD_NAMES}"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", f"{_GNU} General Public License {_FSF} 2 of the License"),
    ("GPL-3.0", f"{_GNU} General Public License {_FSF} 3 of the License"),
    ("LGPL-2.1", f"{_GNU} Lesser General Public License {_FSF} 2.1 of the License"),
    ("LGPL-3.0", f"{_GNU} Lesser General Public License {_FSF} 3 of the License"),
    ("AGPL-3.0", f"{_GNU} Affero General Public License {_FSF} 3 of the License"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
)


def bands(similarity: float, rows: int, miss: float) -> int:
    """Bands of ``rows`` MinHash values that miss a pair of this Jaccard similarity with at most this probability."""
    return math.ceil(math.log(miss) / math.log(1 - similarity**rows))


def lowest_jaccard(containment: float) -> float:
    """Lowest Jaccard similarity of a template and a window that holds this share of its shingles.

    A template has more than half as many shingles as its class, and a window holds up to twice
    the class, all of which may be those of other templates.
    """
    return containment / (4 + 1 - containment)


def _band_keys(hashes: Column, count: int, rows: int) -> Column:
    def key(band: Column) -> Column:
        lowest = lambda row: F.array_min(F.transform(hashes, lambda h: F.xxhash64(h, band * rows + row)))
        return F.xxhash64(band, *(lowest(row) for row in range(rows)))

    return F.transform(F.sequence(F.lit(0), F.lit(count - 1)), key)


def _strongest(matches: DataFrame, longest: int, similarity: float) -> DataFrame:
    """``matches`` without those that rest on the shingles of a better or longer match of another license.

    Such a match has no shingle that the better one lacks, and too few at other places to count alone.
    A match spans at most ``longest`` words, so only matches of neighbouring blocks can meet.
    """
    block = F.floor(F.col("word") / longest)
    better = matches.select(
        "text_key",
        F.explode(F.array(block - 1, block, block + 1)).alias("block"),
        *(F.col(c).alias(f"better_{c}") for c in ("license", "containment", "places", "n")),
    )
    own = F.size(F.array_except("places.h", "better_places.h"))
    elsewhere = F.size(F.array_distinct(F.array_except("places", "better_places")["h"]))
    gives_way = (
        (F.col("better_license") != F.col("license"))
        & ((F.col("better_containment") > F.col("containment")) | (F.col("better_n") > F.col("n")))
        & (own == 0)
        & (elsewhere < F.col("n") * similarity - 1e-9)
    )
    placed = matches.withColumn("block", block)
    same = (placed["text_key"] == better["text_key"]) & (placed["block"] == better["block"])
    return placed.join(better, same & gives_way, "left_anti")


def find_notices(
    docs: DataFrame,
    templates: tuple[tuple[str, str], ...] = TEMPLATES,
    similarity: float = SIMILARITY,
    rows: int = 1,
    miss: float = 1e-6,
) -> DataFrame:
    """License notices in each document (doc_id, text).

    Returns one row per document and license: ``doc_id``, ``license``, the best
    ``containment`` of a notice's shingles, and ``word``, the first word of that
    match.  Where wordings of several licenses fit the same words, the best one
    counts, and all of them in a tie.  Case and punctuation are ignored.  Null and
    empty texts have no notices.  Rows that share a doc_id report together.  A template of fewer
    than five words is an error, as it has no shingle.
    The templates are a fixed list that every task gets.
    """
    if short := [text for _, text in templates if len(re.findall(r"[^\W_]+", text)) < SHINGLE_WORDS]:
        raise ValueError(f"templates of fewer than {SHINGLE_WORDS} words: {short}")
    spark = docs.sparkSession
    listed = F.array(*(F.struct(F.lit(k).alias("license"), F.lit(t).alias("text")) for k, t in templates))
    known = (
        spark.range(1)
        .select(F.posexplode(listed).alias("template", "t"))
        .select("template", "t.license", normal_words(F.col("t.text")).alias("words"))
        .withColumn("known", F.array_distinct(shingles(F.col("words"))))
        .withColumn("n", F.size("known"))
        .filter("n > 0")
        .withColumn("class", F.pow(2, F.ceil(F.log2("n"))).cast("int"))
        .drop("words")
    )
    # A window is twice its class long and starts at each multiple of it.
    longest = max(len(re.findall(r"[^\W_]+", text)) for _, text in templates).bit_length() + 1
    sizes = F.explode(F.array(*(F.lit(2**k) for k in range(longest)))).alias("class")
    wanted = known.select(F.explode("known").alias("h")).distinct()
    text_key = F.xxhash64("doc_id", "text").alias("text_key")
    hits = (
        docs.select("doc_id", text_key, normal_words(F.col("text")).alias("words"))
        .select("doc_id", "text_key", F.posexplode(shingles(F.col("words"))).alias("at", "h"))
        .join(F.broadcast(wanted), "h")
    )
    last = F.floor(F.col("at") / F.col("class"))
    windows = (
        hits.select("*", sizes)
        .select("*", F.explode(F.array(last, last - 1)).alias("window"))
        .groupBy("doc_id", "text_key", "class", "window")
        .agg(F.collect_set(F.struct("at", "h")).alias("places"))
        .withColumn("held", F.array_distinct("places.h"))
        .filter(F.size("held") >= F.col("class") / 2 * similarity)
    )
    count = bands(lowest_jaccard(similarity), rows, miss)
    keyed = known.select("*", F.explode(_band_keys(F.col("known"), count, rows)).alias("band"))
    share = F.size(F.array_intersect("held", "known")) / F.col("n")
    matches = (
        windows.select("*", F.explode(_band_keys(F.col("held"), count, rows)).alias("band"))
        .join(F.broadcast(keyed), ["class", "band"])
        .withColumn("containment", share)
        .filter(F.col("containment") >= similarity - 1e-9)
        .withColumn("places", F.filter("places", lambda place: F.array_contains("known", place["h"])))
        .select("doc_id", "text_key", "license", "template", "n", "containment", F.array_sort("places").alias("places"))
        .distinct()
        .withColumn("word", F.get("places", F.lit(0))["at"])
    )
    return (
        _strongest(stored(matches), 2**longest, similarity)
        .groupBy("doc_id", "license")
        .agg(F.max("containment").alias("containment"), F.max_by("word", F.struct("containment", -F.col("word"))).alias("word"))
    )


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licenses named in every document."""
    return find_notices(read(spark, root, "documents"))
