"""Byte-pair encoding with word ends: texts to token ids and back.

Reads a vocabulary file in the JSON format of common tokenizer libraries.  Text is composed
(NFC), lower-cased and cut into words, white space is dropped, and each word is
merged by the file's list of pairs.  Letters that Unicode gained after version 15 may be cut or
lowered in another way than by those libraries.

A short word is a contiguous array of part boundaries with the rank of each adjacent pair.
The array is scanned for the lowest rank, the boundary between that pair is deleted, and only
the ranks of its two neighbours are looked up anew.  Scanning takes time with the square of the
length, so words of many parts keep their pairs in a heap instead; the result is the same.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmark.llm.common import read

WORD_END = "</w>"
SCANNED_PARTS = 100  # words of more parts are merged with a heap
KNOWN_WORDS = 300_000  # words whose ids a worker keeps
ROWS_AT_ONCE = 500
_NEVER = 1 << 60
_NONE: dict[int, int] = {}

# How the vocabulary cuts words: English contractions, letters, single digits, other signs.
_CONTRACTIONS = "'s|'t|'re|'ve|'m|'ll|'d"
_ASCII_WORDS = re.compile(rf"{_CONTRACTIONS}|[a-z]+|[0-9]|[^ \t-\r0-9a-z]+")
_WORDS = regex.compile(rf"{_CONTRACTIONS}|\p{{L}}+|\p{{N}}|[^\s\p{{L}}\p{{N}}]+")


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte: itself, or the next free one from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


_BYTES = dict(enumerate(_byte_letters()))


class WordBpe:
    """A vocabulary with word ends."""

    def __init__(self, vocabulary: bytes):
        file = json.loads(vocabulary)
        self.ids: dict[str, int] = file["model"]["vocab"]
        self.ranks: dict[str, dict[int, int]] = {}  # by the merged text and the length of its left part
        for rank, (left, right) in enumerate(file["model"]["merges"]):
            self.ranks.setdefault(left + right, {})[len(left)] = rank
        self.special: dict[str, int] = {t["content"]: t["id"] for t in file["added_tokens"]}
        names = sorted(self.special, key=len, reverse=True)
        self.split_special = re.compile(f"({'|'.join(map(re.escape, names))})").split if names else lambda text: [text]
        self.tokens = {i: t for t, i in (self.ids | self.special).items()}
        self.known: dict[str, tuple[int, ...]] = {}

    def rank(self, word: str, start: int, middle: int, end: int) -> int:
        """Rank of merging the parts of ``word`` on both sides of ``middle``; lower ones come first."""
        return self.ranks.get(word[start:end], _NONE).get(middle - start, _NEVER)

    def _scan(self, word: str, bounds: list[int]) -> list[int]:
        """Boundaries that are left of a short word."""
        known = self.ranks.get
        ranks = [
            found.get(middle - start, _NEVER) if (found := known(word[start:end])) else _NEVER
            for start, middle, end in zip(bounds, bounds[1:], bounds[2:], strict=False)
        ]
        while ranks and (lowest := min(ranks)) < _NEVER:
            i = ranks.index(lowest)
            del bounds[i + 1], ranks[i]
            middle = bounds[i]
            if i < len(ranks):
                found = known(word[middle : bounds[i + 2]])
                ranks[i] = found.get(bounds[i + 1] - middle, _NEVER) if found else _NEVER
            if i:
                start = bounds[i - 1]
                found = known(word[start : bounds[i + 1]])
                ranks[i - 1] = found.get(middle - start, _NEVER) if found else _NEVER
        return bounds

    def _merge_long(self, word: str, bounds: list[int]) -> list[int]:
        """The same for any length, in time n log n."""
        after = dict(zip(bounds, bounds[1:], strict=False))
        before = dict(zip(bounds[1:], bounds, strict=False))

        def pair(start: int) -> tuple[int, int, int, int] | None:
            middle = after.get(start)
            end = after.get(middle)
            rank = _NEVER if end is None else self.rank(word, start, middle, end)
            return None if rank == _NEVER else (rank, start, middle, end)

        heap = [p for b in bounds if (p := pair(b))]
        heapq.heapify(heap)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if after.get(start) == middle and after.get(middle) == end:
                after[start], before[end] = end, start
                del after[middle], before[middle]
                for p in (pair(start), pair(before[start]) if start in before else None):
                    if p:
                        heapq.heappush(heap, p)
        return [bounds[0], *sorted(before)]

    def word_ids(self, word: str) -> tuple[int, ...]:
        """Token ids of one word."""
        letters = word.encode("utf-8", "surrogatepass").decode("latin-1").translate(_BYTES)
        bounds = [*range(len(letters)), len(letters) + len(WORD_END)]
        letters += WORD_END
        bounds = (self._scan if len(bounds) <= SCANNED_PARTS else self._merge_long)(letters, bounds)
        return tuple(self.ids[letters[lo:hi]] for lo, hi in zip(bounds, bounds[1:], strict=False))

    def encode(self, text: str | None) -> list[int]:
        """Token ids of a text; none for null.  Names of special tokens in the text become those tokens."""
        out: list[int] = []
        for part in self.split_special(text or ""):
            if part in self.special:
                out.append(self.special[part])
                continue
            for word in words(part):
                ids = self.known.get(word)
                if ids is None:
                    if len(self.known) >= KNOWN_WORDS:
                        self.known.clear()
                    ids = self.word_ids(word)
                    if len(word) <= SCANNED_PARTS:
                        self.known[word] = ids
                out += ids
        return out

    def decode(self, ids: list[int]) -> str:
        """The tokens as the vocabulary writes them, special ones too, with a space between them; unknown ids are left out."""
        return " ".join([t for t in map(self.tokens.get, ids) if t is not None])


def words(text: str) -> list[str]:
    """Words of a text in lower case, composed letters first."""
    if text.isascii():
        return _ASCII_WORDS.findall(text.lower())
    # Each letter is lowered by itself, so a final capital sigma becomes the common small one.
    return _WORDS.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())


@lru_cache(maxsize=2)
def _loaded(vocabulary: bytes) -> WordBpe:
    return WordBpe(vocabulary)


def tokenized(docs: DataFrame, path: str) -> DataFrame:
    """Token ids of each text and the text that they decode to, by the vocabulary file at ``path``.

    Takes ``docs`` (doc_id, text) and returns ``doc_id``, ``ids`` (little-endian unsigned 32-bit
    integers, as training files hold them) and ``decoded``, one row per row.  Null texts count as
    empty.  The driver reads the file and sends it to every executor once.
    """
    with open(path, "rb") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = _loaded(vocabulary.value)
        for batch in batches:
            for lo in range(0, len(batch), ROWS_AT_ONCE):
                some = batch.iloc[lo : lo + ROWS_AT_ONCE]
                ids = [np.array(bpe.encode(t), "<u4") for t in some["text"]]
                decoded = [bpe.decode(i.tolist()) for i in ids]
                yield pd.DataFrame({"doc_id": some["doc_id"], "ids": [i.tobytes() for i in ids], "decoded": decoded})

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id {doc_id}, ids binary, decoded string")


def tokenized_documents(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to.

    ``vocabulary`` defaults to ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return tokenized(read(spark, root, "documents"), path).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
