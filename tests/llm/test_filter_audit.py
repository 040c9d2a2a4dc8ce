import random
import re
from itertools import permutations

from tests.llm.support import SCHEMA, landed, sentence
from trendmark.llm import filter_audit


def fails(row, rows):
    text = row[1] or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": row[0] is not None and any(o[0] is not None and o[0] < row[0] and (o[1] or "") == text for o in rows),
    }


def direct(rows, labels):
    """Runs every order step by step."""
    out = {}
    for part in {r[3] or "" for r in rows}:
        own = [(fails(r, rows), labels.get(r[0], (0, 0))) for r in rows if (r[3] or "") == part]
        shares = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone = [d for d in left if d[0][f]]
                left = [d for d in left if not d[0][f]]
                shares[f] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(d[0][f] for d in own) - len(gone), sum(d[0][f] and sum(d[0].values()) == 1 for d in own),
                    sum(d[1][0] == 1 for d in gone), sum(d[1][1] == 1 for d in gone),
                ]
        for key in out:
            if key[0] == part:
                out[key].append(shares[key[1][key[2] - 1]])
    return out


def test_audit_matches_running_every_order(spark, tmp_path):
    rng = random.Random(4)
    texts = [None, "", " \t", "AB cd", "a # b"]
    for i in range(60):
        words = sentence(rng, rng.choice([20, 60, 90])).split()
        words = words[: rng.choice([10, 90])] * rng.choice([1, 1, 3])
        text = " ".join(words) + rng.choice(["", " $5", " ÄB"])
        texts += [text.upper() if i % 7 == 0 else text] * rng.choice([1, 1, 2])
    rows = [(i, t, "en", rng.choice(["s0", "s0", "s1", "", None]), 0) for i, t in enumerate(texts)]
    rows += [(None, texts[9], "en", "s1", 0), rows[9], (3, "AB cd", "en", "s2", 0)]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, len(texts), 2)}
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as part", "'x' as failed", "0 as rows", "'y' as name")
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id bigint, quality int, toxic int")
    root = landed(spark, tmp_path, documents=docs, labels=marks.unionByName(marks))
    found = {tuple(r)[:3]: list(r)[3:] for r in filter_audit.source_filter_audit(spark, root).collect()}
    assert found == direct(rows, labels)


def test_no_documents_no_rows(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert filter_audit.audit(filter_audit.failures(docs)).count() == 0
