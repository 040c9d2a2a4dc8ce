"""Small invented documents for the text operators, odd rows included."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdeilnorstuäé", k=rng.randint(1, 9))) for _ in range(words))


def frame(spark, texts, lang="en", source="s0"):
    """Documents numbered from 0; the texts may be null."""
    rows = [(i, t, lang, source, None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def landed(spark, tmp_path, **tables) -> str:
    """Write DataFrames as landed tables and return their folder."""
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)
