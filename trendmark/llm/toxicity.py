"""Toxicity scores from a weighted lexicon matched by Aho-Corasick.

Texts are folded first: look-alike letters, accents and digit substitutions map to
one plain letter each, so disguised words still match.  The weights of all matches,
less those inside exception phrases, are normalised by the length of the text and
turned into a probability.

The lexicon and the probability curve are learned from labelled documents: word
beginnings whose share among toxic documents is far above their share elsewhere.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmark.llm.common import read, stored

TRAINING_ROWS = 20_000
LEXICON_TERMS = 5_000
PREFIXES = range(4, 9)

# Letters of other scripts, digits and signs that stand in for a Latin letter; l, 1 and | look like i.
LOOKALIKES = {
    "a": "4@аαа", "b": "8вβ", "c": "сϲ", "d": "ԁ", "e": "3еεё", "g": "9ɡ", "h": "һн", "i": "l1|іιӏı", "j": "ј", "k": "кκ",
    "m": "м", "n": "ո", "o": "0оοσө", "p": "рρ", "s": "5$ѕ", "t": "7+тτ", "u": "υц", "v": "ѵν", "w": "ѡω", "x": "хχ", "y": "уγү",
}
# Phrases in which a listed word is harmless.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "clownfish")


def _folding() -> dict[int, str]:
    table = {ord(c): " " for c in "\t\n\x0b\x0c\r.,;:!?\"'()[]{}<>/\\#*%&=_-~`^"}
    for code in range(0xC0, 0x250):
        table[code] = unicodedata.normalize("NFD", chr(code).lower())[0]
    for plain, others in LOOKALIKES.items():
        table.update({ord(c): plain for c in others})
    return table


_FOLD = _folding()


def fold(text: str | None) -> str:
    """Lower-case text with one plain letter for each look-alike, between spaces; as long as the input plus two."""
    return f" {(text or '').lower().translate(_FOLD)} "


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon weights by folded word beginning, exception phrases, and the curve over the two features."""

    lexicon: dict[str, float]
    curve: tuple[float, float, float] = (-4.0, 1.0, 1.0)
    exceptions: tuple[str, ...] = EXCEPTIONS

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, weight in self.lexicon.items():
            found.add_word(f" {term}", (len(term), weight))
        for phrase in self.exceptions:
            folded = fold(phrase).rstrip()
            found.add_word(folded, (len(folded) - 1, None))
        if len(found):
            found.make_automaton()
        return found


def features(text: str | None, found: ahocorasick.Automaton) -> tuple[float, float]:
    """Logarithms of the total weight of the matches and of their weight per hundred words."""
    folded = fold(text)
    best: dict[int, float] = {}
    excused = []
    for end, (length, weight) in found.iter(folded) if len(found) else ():
        start = end - length + 1
        if weight is None:
            excused.append((start, end))
        else:
            best[start] = max(weight, best.get(start, 0.0))
    for first, last in excused:
        for start in [s for s in best if first <= s <= last]:
            del best[start]
    total = sum(best.values())
    return math.log1p(total), math.log1p(100 * total / max(1, len(folded.split()))) if total else 0.0


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Probability from 0 to 1 that a text is toxic; null and empty texts get that of a text without matches."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        found = model.automaton()
        base, by_total, by_rate = model.curve
        for texts in batches:
            rows = [features(t, found) for t in texts]
            yield pd.Series([1 / (1 + math.exp(-(base + by_total * a + by_rate * b))) for a, b in rows], dtype="float64")

    return score(text)


def _fit(x: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression by Newton steps; the penalty keeps separable data finite."""
    x = np.column_stack([np.ones(len(x)), x])
    w, penalty = np.zeros(3), np.array([1e-3, 1e-2, 1e-2])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(penalty), x.T @ (y - p) - penalty * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return tuple(float(v) for v in w)


def learn(
    labelled: DataFrame, rows: int = TRAINING_ROWS, terms: int = LEXICON_TERMS, exceptions: tuple[str, ...] = EXCEPTIONS
) -> ToxicityModel:
    """Learn a model from ``labelled`` (doc_id, text, toxic 0/1).

    At most ``rows`` documents are used, in an order of hashed ids, and at most
    ``terms`` entries are kept; both bounds limit what reaches the driver.  Rows
    without a text or label are left out.  With labels of one kind only, the lexicon
    is empty and every text gets the share of toxic labels; without labels no text counts as toxic.
    """
    sample = stored(
        labelled.select("doc_id", "text", F.col("toxic").cast("int").alias("toxic"))
        .dropna(subset=["text", "toxic"])
        .orderBy(F.xxhash64("doc_id"))
        .limit(rows)
    )
    sample = sample.repartition(sample.sparkSession.sparkContext.defaultParallelism)
    of_kind = dict(sample.groupBy("toxic").count().collect())
    n_toxic, n_clean = of_kind.get(1, 0), of_kind.get(0, 0)
    if not n_toxic or not n_clean:
        share = (n_toxic + 0.5) / (n_toxic + n_clean + 2)
        return ToxicityModel({}, (math.log(share / (1 - share)), 0.0, 0.0), exceptions)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kinds = Counter(), Counter()
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                kinds[toxic].update({w[:k] for w in set(fold(text).split()) for k in PREFIXES if len(w) >= k})
        seen = list(kinds[0].keys() | kinds[1].keys())
        yield pd.DataFrame({"term": seen, "clean": [kinds[0][t] for t in seen], "toxic": [kinds[1][t] for t in seen]})

    weight = F.log((F.col("toxic") + 0.5) / (n_toxic + 1)) - F.log((F.col("clean") + 0.5) / (n_clean + 1))
    ranked = (
        sample.select("text", "toxic")
        .mapInPandas(count, "term string, clean bigint, toxic bigint")
        .groupBy("term")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .filter(F.col("toxic") >= max(2, n_toxic // 200))
        .withColumn("weight", weight)
        .filter("weight > 2")
        .orderBy(F.desc(F.col("weight") * F.log1p("toxic")), "term")
        .limit(terms)
        .collect()
    )
    lexicon: dict[str, float] = {}
    for row in sorted(ranked, key=lambda r: len(r.term)):  # a longer beginning must add something to a shorter one
        if row.weight > max((lexicon.get(row.term[:k], 0.0) for k in PREFIXES), default=0.0) + 0.5:
            lexicon[row.term] = row.weight

    plain = ToxicityModel(lexicon, exceptions=exceptions)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = plain.automaton()
        for batch in batches:
            yield pd.DataFrame([(*features(t, found), y) for t, y in zip(batch["text"], batch["toxic"], strict=True)], columns=list("aby"))

    points = np.array(sample.select("text", "toxic").mapInPandas(measure, "a double, b double, y double").collect())
    return ToxicityModel(lexicon, _fit(points[:, :2], points[:, 2]), exceptions)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that no model learns from; a null id counts as held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def learn_from_tables(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from the labelled documents that are not held out.

    ``rows`` labels are picked first, so only that many ids are sent to every task.
    """
    picked = (
        labels.select("doc_id", "toxic")
        .dropna()
        .filter(~held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(rows)
    )
    return learn(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id"), rows)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, and whether it was held out from learning."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    model = learn_from_tables(docs, read(spark, root, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
