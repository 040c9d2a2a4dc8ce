"""Secret scanning against a direct search; all credentials here are made up for the tests."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from tests.llm.support import frame, landed, sentence
from trendmark.llm import secret_scan as scan

ASSIGN = re.compile(
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)


def direct(text):
    text = text or ""
    spans = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(spans)


def texts():
    rng = random.Random(5)
    bits = [
        "password=abc12345", "PassWord : 'short", "token=token:abcdefgh", "api_key=\"Zz9/+=._-x", "APIKEY=12345",
        "AKIA" + "Q7" * 8, "AKIA" + "Q7" * 9 + "é", "AKIAAKIA" + "B2" * 7, "0123456789abcdef" * 2, "f" * 23, "secret=" + "ab12" * 8,
        "😀 token = deadbeefdeadbeefdeadbeef", "token\n=abcdefgh",
    ]
    made = [" ".join(rng.choice(bits) if rng.random() < 0.3 else sentence(rng, 3) for _ in range(rng.randint(1, 25))) for _ in range(80)]
    return [None, "", "password=", *bits, *made, *made[:5], " ".join(bits * 200)]


def test_documents_match_a_direct_search(spark, tmp_path):
    given = texts()
    rows = {r.doc_id: r for r in scan.document_secrets(spark, landed(spark, tmp_path, documents=frame(spark, given))).collect()}
    assert len(rows) == len(given)
    for i, text in enumerate(given):
        want = direct(text)
        listed = ",".join(f"{k}:{s}:{e}" for s, _, k, e in want)
        assert [rows[i].n_assign, rows[i].n_access, rows[i].n_hex] == [sum(w[1] == k for w in want) for k in range(3)]
        assert rows[i].base_sha256 == hashlib.sha256(listed.encode()).hexdigest(), text
        assert set(filter(None, listed.split(","))) <= set(rows[i].spans.split(","))


def test_only_unseen_pairs_are_scanned(spark):
    old = spark.createDataFrame([("a", "password=abcdef1"), ("b", "password=abcdef1"), (None, None)], "path string, text string")
    first, ledger = scan.scan_history(old, rules=scan.BASE_RULES[:1])
    assert {(r.path, len(r.spans)) for r in first.collect()} == {("a", 1), ("b", 1), (None, 0)}
    grown = old.unionByName(spark.createDataFrame([("a", "AKIA" + "Z9" * 8)], "path string, text string"))
    assert scan.update_ledger(old, ledger, scan.BASE_RULES[:1]).count() == 0
    found, new = scan.scan_history(grown, ledger, scan.BASE_RULES)
    scanned = sorted(tuple(sorted(r[0])) for r in new.select(F.map_keys("findings")).collect())
    assert scanned == [("access@1", "assign@1", "hex@1"), ("access@1", "hex@1"), ("access@1", "hex@1")]
    assert sorted((str(r.path), [s.kind for s in r.spans]) for r in found.collect()) == [
        ("None", []), ("a", ["access"]), ("a", ["assign"]), ("b", ["assign"]),
    ]


def test_empty_history(spark):
    found, new = scan.scan_history(spark.createDataFrame([], "path string, text string"))
    assert found.count() == 0 and new.count() == 0
