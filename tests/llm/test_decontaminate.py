import random
import re

from tests.llm.support import frame, sentence
from trendmark.llm import decontaminate


def grams(text):
    words = [w for w in re.split(r"[\W_]+", (text or "").lower()) if w]
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def holds(text, phrase):
    """Whether the words of a short phrase follow each other in a text."""
    split = lambda t: [w for w in re.split(r"[\W_]+", (t or "").lower()) if w]
    words, own = split(text), split(phrase)
    return bool(own) and any(words[i : i + len(own)] == own for i in range(len(words)))


def test_pairs_match_exact_containment(spark):
    rng = random.Random(2)
    items = [sentence(rng, rng.choice([3, 5, 6, 12, 30, 70])) for _ in range(30)] + [None, "", "one two"]
    docs = [None, "", "a b"]
    for _ in range(120):
        words = sentence(rng, rng.choice([0, 10, 300])).split()
        for item in rng.sample(items[:30], 2):
            passage = item.upper().split(" ")
            for _ in range(rng.choice([0, 0, 1, 2])):
                passage[rng.randrange(len(passage))] = "changed"
            words += [*passage, "\n,", *sentence(rng, 4).split()]
        docs.append(" ".join(words))
    docs.append(" ".join(docs[3:]))
    docs.append(docs[3])
    table = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    found = decontaminate.find_items(frame(spark, docs), table).collect()
    sets = [grams(t) for t in items]
    want = {
        (d, i): len(s & held)
        for d, t in enumerate(docs)
        for held in [grams(t)]
        for i, s in enumerate(sets)
        if s and 10 * len(s & held) >= 8 * len(s)
    } | {(d, i): 1 for d, t in enumerate(docs) for i, s in enumerate(sets) if not s and holds(t, items[i])}
    assert {(r.doc_id, r.item_id): r.n_shared for r in found} == want and len(want) > 100
    assert len(found) == len(want)


def test_a_phrase_of_many_items_makes_no_pairs(spark):
    rng = random.Random(6)
    phrase = "which of the following is not"
    items = [f"{phrase} {sentence(rng, 12)}" for _ in range(40)]
    table = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    keyed = decontaminate.item_shingles(table).collect()
    common = {r.h for r in keyed if sum(o.h == r.h for o in keyed) > 1}
    assert common and not any(r.signature and r.h in common for r in keyed)
    docs = [f"{sentence(rng, 9)} {phrase} {sentence(rng, 9)}" for _ in range(50)] + [items[3]]
    assert [(r.doc_id, r.item_id) for r in decontaminate.find_items(frame(spark, docs), table).collect()] == [(50, 3)]


def test_short_items_drop_nothing(spark):
    docs = frame(spark, ["all of the above", "x y z"])
    table = spark.createDataFrame([(1, "of the"), (2, "x y z"), (None, "above")], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_items(docs, table).collect()}
    assert found == {(0, 1), (1, 2), (0, None)}
    assert decontaminate.drop_contaminated(docs, table).count() == 2


def test_dropping_keeps_rows_and_columns(spark):
    item = "alpha beta gamma delta epsilon zeta"
    docs = frame(spark, [item, None, "clean text", "", f"x {item} y"])
    docs = docs.unionByName(docs.filter("doc_id = 2"))
    table = spark.createDataFrame([(1, item)], "item_id bigint, text string")
    kept = decontaminate.drop_contaminated(docs, table)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2, 2, 3]
    assert decontaminate.drop_contaminated(docs, table.limit(0)).count() == 6
    assert decontaminate.find_items(docs.limit(0), table).count() == 0
