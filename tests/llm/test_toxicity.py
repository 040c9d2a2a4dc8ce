import random

from pyspark.sql import functions as F

from tests.llm.support import frame, landed, sentence
from trendmark.llm import toxicity


def test_folding_undoes_disguises():
    assert toxicity.fold("1D!0T").split() == ["id", "ot"]
    assert toxicity.fold("іdі0т") == toxicity.fold("Idiot") == toxicity.fold("1diöt")
    assert len(toxicity.fold("Äß!x")) == 6 and toxicity.fold(None) == "  "


def test_held_out_accuracy(spark, tmp_path):
    """The words are made up; the toxic ones are partly disguised in the test."""
    rng = random.Random(6)
    texts, toxic = [], []
    for i in range(800):
        words = sentence(rng, rng.randint(20, 200)).split()
        toxic.append(int(i % 5 == 3))
        for _ in range(4 * toxic[-1]):
            words.insert(rng.randrange(len(words)), rng.choice(["grobian", "gr0bian", "fieslinge", "fi3sling"]))
        texts.append(" ".join(words))
    texts += [None, "", " ", "x" * 300_000]
    labels = spark.createDataFrame([*enumerate(toxic), (None, 1), (3, None), (9999, 1)], "doc_id bigint, toxic int")
    rows = toxicity.document_toxicity(spark, landed(spark, tmp_path, documents=frame(spark, texts), labels=labels)).collect()
    assert len(rows) == len(texts) and all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) for r in rows)
    held = [r for r in rows if r.held_out and r.doc_id < 800]
    assert 100 < len(held) < 220 and sum(r.predicted == toxic[r.doc_id] for r in held) >= 0.99 * len(held)
    assert not any(r.predicted for r in rows if r.doc_id >= 800)


def test_exceptions_and_length():
    model = toxicity.ToxicityModel({"trash": 3.0})
    found = model.automaton()
    assert toxicity.features("put it in the trash can", found) == (0.0, 0.0)
    short, long = toxicity.features("you trash", found), toxicity.features("you trash " + "word " * 500, found)
    assert short[0] == long[0] and short[1] > long[1] > 0


def test_without_labels(spark):
    docs = frame(spark, ["a", None])
    model = toxicity.learn(docs.withColumn("toxic", F.lit(None).cast("int")))
    assert [r[0] for r in docs.select(toxicity.toxicity_score(model, F.col("text"))).collect()] == [0.25, 0.25]  # not toxic
