import random
import re

import numpy as np
import pytest

from tests.llm.support import frame, sentence
from trendmark.llm import near_duplicates as near


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def direct(texts, n, percent):
    sets, up = [shingles(t, n) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and up[i] != up[j] and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((up[i], up[j]))
                up = [low if u == high else u for u in up]
    return [(len(s), u) for s, u in zip(sets, up)]


def copies(rng, sizes, each):
    texts = []
    for n in sizes:
        base = sentence(rng, n).split()
        for _ in range(each):
            words = list(base)
            for _ in range(rng.randint(0, max(1, n // 25))):
                i = rng.randrange(len(words))
                words[i : i + rng.randint(0, 2)] = rng.choice([[], ["NEW"], ["x", "y"]])
            texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize(("n", "percent"), [(4, 85), (5, 80)])
def test_groups_match_all_pairs(spark, monkeypatch, n, percent):
    rng = random.Random(11)
    passage = sentence(rng, 50)
    texts = [None, "", " \n", "A b", "a B", "a b c d", "ä", "Ä", *copies(rng, [3, 8, 20, 60, 150, 400], 40)]
    texts += [f"{passage} {sentence(rng, 60)}" for _ in range(60)] + texts[8:20]
    want = direct(texts, n, percent)
    for bound in (near.NODE_SHINGLES, 1500):  # the second spreads clusters over many nodes
        monkeypatch.setattr(near, "NODE_SHINGLES", bound)
        rows = {r.doc_id: (r.n_shingles, r.component_id) for r in near.near_duplicates(frame(spark, texts), n, percent).collect()}
        assert [rows[i] for i in range(len(texts))] == want


def test_a_quoted_passage_does_not_chain_texts(spark, monkeypatch):
    rng = random.Random(7)
    passage = sentence(rng, 60)
    texts = [f"{sentence(rng, 70)} {passage} {sentence(rng, 70)}" for _ in range(400)]
    compared, tasks = [], near._tasks
    monkeypatch.setattr(near, "_tasks", lambda sets: compared.append(sets.count()) or tasks(sets))
    groups = near.near_duplicates(frame(spark, [*texts, texts[0] + " end"])).filter("component_id != doc_id").collect()
    assert [(r.doc_id, r.component_id) for r in groups] == [(400, 0)]
    assert compared[0] < 20  # the two linked texts and few others


def test_one_document_of_each_group_stays(spark):
    texts = copies(random.Random(3), [20, 90], 15)
    kept = near.drop_near_duplicates(frame(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted({w[1] for w in direct(texts, 5, 80)})


@pytest.mark.parametrize("percent", [80, 85])
def test_linked_sets_share_a_part(percent):
    rng = np.random.default_rng(0)
    for n in [1, 2, 3, 5, 6, 7, 13, 20, 40, 100, 700]:
        for _ in range(60):
            a = np.unique(rng.integers(0, 2**64, n, np.uint64))
            gone = rng.integers(0, n * (100 - percent) // 100 + 1)
            new = rng.integers(0, 2**64, int((len(a) - gone) * 100 / percent - len(a) + 1e-9), np.uint64)
            b = np.unique(np.concatenate([rng.permutation(a)[gone:], new]))
            both = len(np.intersect1d(a, b))
            assert 100 * both >= percent * (len(a) + len(b) - both)
            assert np.intersect1d(near.part_keys(a, percent), near.part_keys(b, percent)).size
            shared = np.intersect1d(near.part_keys(a, percent), near.part_keys(b, percent))
            needed, found = np.unique(shared & np.uint64(0xFFFF), return_counts=True)
            assert (found >= needed).any()  # as many as the keys say


def test_empty_and_repeated_rows(spark):
    docs = frame(spark, ["one two three four five", None])
    assert near.near_duplicates(docs.limit(0)).count() == 0
    rows = near.near_duplicates(docs.unionByName(docs)).collect()
    assert sorted((r.doc_id, r.component_id) for r in rows) == [(0, 0), (0, 0), (1, 1), (1, 1)]


@pytest.mark.parametrize("percent", [80, 85])
def test_trees_lose_no_link(percent):
    rng = np.random.default_rng(5)
    common = rng.integers(0, 2**64, 600, np.uint64)
    sets = []
    for size in [1, 4, 30, 90, 600] * 8:  # families that share half of their shingles, as quoting texts do
        base = np.concatenate([common[: size // 2], rng.integers(0, 2**64, size - size // 2, np.uint64)])
        for _ in range(8):
            changed = base.copy()
            changed[rng.permutation(size)[: rng.integers(0, size // 5 + 1)]] = rng.integers(0, 2**64, 1, np.uint64)
            sets.append(np.unique(changed))
    whole, up = [set(s.tolist()) for s in sets], list(range(len(sets)))
    for i, a in enumerate(whole):
        for j, b in enumerate(whole[:i]):
            if up[i] != up[j] and 100 * len(a & b) >= percent * len(a | b):
                up = [up[j] if u == up[i] else u for u in up]
    links = near.linked(sets, percent)
    assert all(100 * len(whole[i] & whole[j]) >= percent * len(whole[i] | whole[j]) for i, j in links)
    assert all(up[i] == up[j] for i, j in links)
    assert len(links) == len(sets) - len(set(up))  # a forest with as many trees as there are groups
