import random

from tests.llm.support import frame, sentence
from trendmark.llm import line_dedup


def within_one_edit(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[k + (len(a) >= len(b)) :] == b[k + (len(b) >= len(a)) :]


def direct(texts):
    seen, gone = [], set()
    for d, text in enumerate(texts):
        for at, line in enumerate((text or "").split("\n")):
            words = line.split()
            if words:
                if words in seen:
                    gone.add((d, at, False))
                elif len(words) >= 5 and any(len(s) >= 5 and within_one_edit(words, s) for s in seen):
                    gone.add((d, at, True))
                seen.append(words)
    return gone


def edited(rng, line):
    words = line.split()
    for _ in range(rng.choice([1, 1, 1, 2])):
        i = rng.randrange(len(words))
        words[i : i + rng.choice([0, 1])] = rng.choice([[], ["new"], ["x"]])
    return " ".join(words)


def test_lines_match_a_direct_search(spark):
    rng = random.Random(9)
    base = [sentence(rng, n) for n in [5, 5, 6, 6, 7, 8, 9, 10, 11, 20, 31, 400] * 2]
    pool = base + [edited(rng, rng.choice(base)) for _ in range(150)] + ["", "short line", "  a  b c d e ", "a b c d e"]
    texts = [None, "", "\n\n", *("\n".join(rng.choices([*pool, sentence(rng, 7)], k=rng.randint(1, 6))) for _ in range(120))]
    found = line_dedup.repeated_lines(frame(spark, texts)).collect()
    want = direct(texts)
    assert {(r.doc_id, r.at) for r in found} == {w[:2] for w in want} and len(found) == len(want)
    assert sum(w[2] for w in want) > 50
    kept = {r.doc_id: r for r in line_dedup.dedupe_lines(frame(spark, texts)).collect()}
    gone = {w[:2] for w in want}
    for d, text in enumerate(texts):
        lines = None if text is None else [x for i, x in enumerate(text.split("\n")) if (d, i) not in gone]
        assert kept[d].text == (lines if lines is None else "\n".join(lines))
        assert kept[d].lines_removed == sum(g[0] == d for g in gone) >= kept[d].near_removed


def test_equal_lines_of_any_length_repeat(spark):
    text = "All rights reserved.\n\n这是一行没有空格的文字\none"
    rows = line_dedup.dedupe_lines(frame(spark, [text, text, "All rights\ntwo"])).collect()
    assert {r.doc_id: (r.text, r.lines_removed) for r in rows} == {0: (text, 0), 1: ("", 3), 2: ("All rights\ntwo", 0)}


def test_edits_between_words(spark):
    pairs = [("a b c", "a b c"), ("a b c", "a c"), ("a c", "a b c"), ("a b c", "a x c"), ("a b", "a b c"), ("b c", "a b c")]
    pairs += [("a b c", "a c b"), ("a b c", "x b y"), ("a b c d", "a b"), ("a a b", "a b b"), ("a a a", "a a"), ("", "a")]
    words = spark.createDataFrame([(i, x.split(), y.split()) for i, (x, y) in enumerate(pairs)], "i int, a array<string>, b array<string>")
    found = {r.i: r.near for r in words.select("i", line_dedup._within_one_edit(words.a, words.b).alias("near")).collect()}
    assert [found[i] for i in range(len(pairs))] == [within_one_edit(x.split(), y.split()) for x, y in pairs]


def test_odd_rows(spark):
    docs = frame(spark, ["one two three four five"] * 2)
    assert line_dedup.dedupe_lines(docs.limit(0)).count() == 0
    same = docs.filter("doc_id = 0").unionByName(docs.filter("doc_id = 0"))
    assert [r.lines_removed for r in line_dedup.dedupe_lines(same).collect()] == [0, 0]
    unnamed = docs.selectExpr("if(doc_id = 0, null, doc_id) as doc_id", "text", "7 as near", "8 as at", "9 as first", "1 as gone", "2 as near_removed", "3 as found")
    rows = line_dedup.dedupe_lines(unnamed).collect()
    assert sorted((str(r.doc_id), r.lines_removed) for r in rows) == [("1", 1), ("None", 0)]
