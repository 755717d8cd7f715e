import numpy as np
from pyspark.sql import functions as F

from clinispark.llm import quality_classifier as Q
from tests.llm.rows import documents, empty, frame


def labelled(n=600, seed=4):
    """Made-up texts whose class shows in their words."""
    r = np.random.default_rng(seed)
    words = ["".join(r.choice(list("abcdefgh"), r.integers(2, 8))) for _ in range(500)]
    return [(i, " ".join(r.choice(words[:300] if i % 2 else words[200:], 60)), i % 2) for i in range(n)]


def test_held_out_accuracy(spark):
    rows = spark.createDataFrame(labelled(), "doc_id long, text string, quality int")
    examples = Q.labelled_examples(rows.drop("quality"), rows.drop("text"), "quality", 10_000)
    assert examples.count() == rows.where(~Q.held_out()).count()
    scored = Q.with_quality(rows.where(Q.held_out()), Q.fit(examples))
    right = scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.95


def test_odd_rows_have_scores(spark):
    rows = documents()
    weights = Q.fit(spark.createDataFrame([("a", None)], "text string, label int"))
    got = Q.with_quality(frame(spark, rows), weights).collect()
    assert len(got) == len(rows) and {r.score for r in got} == {0.5} and {r.predicted for r in got} == {1}
    assert Q.with_quality(empty(spark), weights).collect() == []


def test_long_texts_are_hashed_whole(monkeypatch):
    text = " ".join(t for _, t, _ in labelled(50)).encode()
    whole = Q.features(text, 1 << 12)
    monkeypatch.setattr(Q, "BLOCK", 100)
    assert all(np.allclose(a, b) for a, b in zip(whole, Q.features(text, 1 << 12), strict=True))
