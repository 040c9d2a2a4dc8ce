import random

import numpy as np

from tests.llm.support import frame, sentence
from trendmark.llm import repeated_passages as passages


def direct(texts):
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(data[i : i + 100])
        spans = len(bytes(gone).replace(b"\0", b" ").split())
        out.append((len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g)))
    return out


def test_suffix_arrays():
    rng = np.random.default_rng(3)
    for n in [0, 1, 5, 8, 9, 10, 11, 100, 1000]:
        for high in (2, 3, 200):
            s = rng.integers(1, high, n)
            assert passages.suffix_array(s).tolist() == sorted(range(n), key=lambda i: s[i:].tolist())


def test_passages_match_a_direct_search(spark, monkeypatch):
    rng = random.Random(13)
    shared = [sentence(rng, n) for n in (15, 20, 40, 90, 300)]
    texts = [None, "", "short", "x" * 99, "y" * 100, "y" * 100, "ab" * 400, "é" * 350]
    for _ in range(150):
        parts = [sentence(rng, rng.randint(1, 30)) for _ in range(3)]
        for _ in range(rng.randint(0, 3)):
            whole = rng.choice(shared)
            cut = rng.randrange(len(whole) // 2)
            parts.insert(rng.randrange(4), whole[cut : cut + rng.randint(60, 1500)])
        texts.append(" ".join(parts))
    texts += texts[20:40]
    want = direct(texts)
    assert sum(w[1] > 0 for w in want) > 60
    for bound in (passages.TASK_BYTES, 5000):
        monkeypatch.setattr(passages, "TASK_BYTES", bound)
        rows = {r.doc_id: r for r in passages.remove_repeats(frame(spark, texts)).collect()}
        for i, w in enumerate(want):
            assert (*rows[i][1:4], bytes(rows[i].kept)) == w, i


def test_common_short_phrases_stay_within_a_task(spark, monkeypatch):
    rng, bound, late = random.Random(5), 5000, passages._late_task
    phrases = [sentence(rng, 40)[:n] for n in (40, 75, 98)]
    texts = [f"{sentence(rng, 30)}{phrases[k % 3]}{sentence(rng, 30)}" for k in range(900)]
    texts += [f"{sentence(rng, 3)}{t[60:-60]}" for t in texts[:30]]

    def bounded(rows):
        assert rows["segment"].map(len).sum() < 5 * bound  # an average of one, and whole anchors
        return late(rows)

    monkeypatch.setattr(passages, "TASK_BYTES", bound)
    monkeypatch.setattr(passages, "_late_task", bounded)
    rows = {r.doc_id: r for r in passages.remove_repeats(frame(spark, texts)).collect()}
    for i, w in enumerate(direct(texts)):
        assert (*rows[i][1:4], bytes(rows[i].kept)) == w, i


def test_long_runs_of_one_byte_or_pattern(spark, monkeypatch):
    rng = random.Random(8)
    for pattern in (b" ", b"ab", b"abc" * 11):
        data = np.frombuffer(pattern * (1_000_000 // len(pattern)), np.uint8)
        keys, starts, counts = passages.anchored(data)
        assert len(keys) < 20_000 and counts.max() < 256 and counts.sum() == len(data) - 99
        assert (starts[1:] == starts[:-1] + counts[:-1]).all()
    texts = [" " * 120, f"{sentence(rng, 9)}{' ' * 90_000}{sentence(rng, 9)}", f"x{' ' * 350}y", "=-" * 4000, "-=" * 300]
    texts += [f"{sentence(rng, 20)}{'=' * n}{sentence(rng, 20)}" for n in (99, 100, 101, 127, 170, 230, 400)]
    want = direct(texts)
    for bound in (passages.TASK_BYTES, 2000):
        monkeypatch.setattr(passages, "TASK_BYTES", bound)
        rows = {r.doc_id: r for r in passages.remove_repeats(frame(spark, texts)).collect()}
        for i, w in enumerate(want):
            assert (*rows[i][1:4], bytes(rows[i].kept)) == w, i


def test_odd_rows(spark):
    docs = frame(spark, ["z" * 50 + "ab" * 30])
    assert passages.remove_repeats(docs.limit(0)).count() == 0
    assert [r.n_removed for r in passages.remove_repeats(docs.unionByName(docs)).collect()] == [0, 0]
    unnamed = docs.unionByName(docs.selectExpr("cast(null as bigint) doc_id", "text", "lang", "source", "n_chars"))
    assert {(r.doc_id, r.n_removed) for r in passages.remove_repeats(unnamed).collect()} == {(None, 0), (0, 110)}
