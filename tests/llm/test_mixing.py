import random
from collections import defaultdict

import pytest

from tests.llm.support import frame, landed, sentence
from trendmark.llm import mixing


def poured(budget, nodes):
    """Shares by repeated rounds: full nodes leave, the others share again."""
    got, left = {}, dict(nodes)
    while left:
        level = budget / sum(w for w, _ in left.values())
        full = {k: most for k, (w, most) in left.items() if most <= w * level}
        if not full:
            return got | {k: w * level for k, (w, _) in left.items()}
        got |= full
        budget -= sum(full.values())
        left = {k: v for k, v in left.items() if k not in full}
    return got


def test_budgets_match_repeated_rounds(spark):
    rng = random.Random(1)
    leaves = {(a, b, c): rng.choice([1, 5, 50, 900]) for a in "xy" for b in ("en", "de", "") for c in "123"}
    weights = {"domain": {"x": 3.0, "y": 1.0}, "lang": {"en": 2.0, "de": 1.0}}
    table = spark.createDataFrame([(list(k), v) for k, v in leaves.items()], "leaf array<string>, tokens bigint")
    got = {tuple(r.leaf): r.budget for r in mixing.leaf_budgets(table, weights, mixing.LEVELS, 0.5, 2).collect()}
    budgets = {(): 0.5 * sum(leaves.values())}
    for depth, level in enumerate(mixing.LEVELS, 1):
        below = defaultdict(dict)
        for leaf, tokens in leaves.items():
            node = leaf[:depth]
            w = weights.get(level, {}).get(node[-1], min(weights.get(level, {"": 1}).values()))
            below[node[:-1]][node] = (w, below[node[:-1]].get(node, (0, 0))[1] + 2 * tokens)
        budgets = {k: v for parent, b in budgets.items() for k, v in poured(b, below[parent]).items()}
    assert got == pytest.approx(budgets) and sum(got.values()) == pytest.approx(0.5 * sum(leaves.values()))


def test_leaves_fill_their_budget(spark, tmp_path):
    rng = random.Random(8)
    docs = frame(spark, [sentence(rng, rng.randint(1, 60)) for _ in range(900)], "en", "big")
    for k, lang in enumerate(("en", "de", None)):
        more = frame(spark, [None, "", *(sentence(rng, 20) for _ in range(30))], lang, None if k == 2 else f"s{k}")
        docs = docs.unionByName(more.selectExpr(f"doc_id + {1000 * (k + 1)} as doc_id", "text", "lang", "source", "n_chars"))
    rows = mixing.mixed_documents(spark, landed(spark, tmp_path, documents=docs)).collect()
    again = mixing.mixed_documents(spark, str(tmp_path)).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again)) and len({r.doc_id for r in rows}) == len(rows)
    total = docs.select(mixing.token_count(docs.text).alias("n")).groupBy().sum().first()[0]
    taken = sum(r.epochs * r.n_tokens for r in rows)
    assert 0 <= taken - total / 2 <= 4 * 60
    assert {r.epochs for r in rows if r.domain == "niche"} == {4} and {r.domain for r in rows} == {"bulk", "niche"}


def test_empty_table(spark):
    docs = frame(spark, ["a"]).limit(0)
    assert mixing.mix(mixing.with_domain(docs)).count() == 0


def test_columns_named_like_internal_ones_stay(spark):
    docs = frame(spark, [f"some words here {i}" for i in range(40)]).selectExpr("*", "'d' as domain", "doc_id as mix", "doc_id as plan", "doc_id as start")
    rows = mixing.mix(docs).collect()
    assert rows and all(r.mix == r.plan == r.start == r.doc_id and r.epochs > 0 for r in rows)
