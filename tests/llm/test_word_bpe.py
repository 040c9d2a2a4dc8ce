import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.support import frame, landed, sentence
from trendmark.llm import word_bpe

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
LETTERS = ["abcdeinorsth'  ", "ABCéÉüñß 1234 !?#$\x1c\x1f\t\x85\xa0", "日本語中文カナ漢字 ", "ΑΣσς Σ.Σ'S 'LL", "👍🏽é̄́ ﬁ İıǅ"]


def odd_texts():
    rng = random.Random(2)
    texts = ["".join(rng.choices(rng.choice(LETTERS) + rng.choice(LETTERS), k=rng.randint(0, 60))) for _ in range(400)]
    texts += ["".join(rng.choices("abcdeinorsth", k=n)) for n in (99, 100, 101, 150, 5000)]  # both ways of merging
    texts += ["", " \n", "a" * 3000, "x<|endoftext|>y <|startoftext|><|END|>", sentence(rng, 30_000), "don't we'll it's"]
    return texts


@pytest.mark.parametrize("scanned", [word_bpe.SCANNED_PARTS, 0])
def test_ids_and_text_match_the_common_library(monkeypatch, scanned):
    monkeypatch.setattr(word_bpe, "SCANNED_PARTS", scanned)
    library = Tokenizer.from_file(FILE)
    with open(FILE, "rb") as file:
        own = word_bpe.WordBpe(file.read())
    for text in odd_texts():
        want = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text) == want
        assert own.decode(want) == library.decode(want, skip_special_tokens=False)


def test_documents_report_counts_and_digests(spark, tmp_path):
    texts = [None, *odd_texts()]
    docs = frame(spark, texts).selectExpr("*", "'x' as ids", "1 as n_tokens")
    library = Tokenizer.from_file(FILE)
    sha = lambda data: hashlib.sha256(data).hexdigest()
    want = []
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        want.append((i, len(ids), sha(np.array(ids, "<u4").tobytes()), sha(library.decode(ids, skip_special_tokens=False).encode())))
    found = word_bpe.tokenized_documents(spark, landed(spark, tmp_path, documents=docs)).collect()
    assert sorted(map(tuple, found)) == want
    assert word_bpe.tokenized_documents(spark, landed(spark, tmp_path / "none", documents=docs.limit(0))).count() == 0
