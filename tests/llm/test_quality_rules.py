import re
from collections import Counter

import numpy as np

from clinispark.llm import boosted_trees, quality_rules
from tests.llm.rows import documents, empty, frame


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    again, seen, n_dup = Counter(runs), set(), 0
    covered = {i + k for i, r in enumerate(runs) if again[r] > 1 for k in range(3)}
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            n_dup += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), n_dup, len(covered)


def test_counts_against_plain_python(spark):
    rows = documents() + [(900, "# a | b\na b c a b c\na b c a b c\n<x> $5 % & *", *[None] * 5)]
    trees = boosted_trees.train(np.zeros((0, len(quality_rules.FEATURES))), np.zeros(0),
                                list(quality_rules.FEATURES.values()))
    made = quality_rules.with_quality_rules(frame(spark, rows), trees)
    assert made.columns[-3:] == ["score", "base_failed", "kept"] and made.columns.count("n_words") == 1
    texts = {i: t for i, t, *_ in rows}
    for r in made.collect():
        counts = plain_counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts
        assert r.base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
        assert r.kept == (not r.base_failed) and r.score == 0.5  # nothing was learnt
    assert quality_rules.with_quality_rules(empty(spark), trees).collect() == []


def test_learns_from_examples(spark):
    rng = np.random.default_rng(0)
    words = ["".join(rng.choice(list("abcdefgh"), rng.integers(2, 8))) for _ in range(400)]
    rows = []
    for i in range(400):
        text = " ".join(rng.choice(words, 120))
        rows.append((text if i % 2 else re.sub(" ", " ## ", text).upper(), i % 2))
    examples = spark.createDataFrame(rows[:300] + [("no label", None), (None, 0)], "text string, label int")
    trees = quality_rules.fit(examples)
    held_out = quality_rules.with_quality_rules(spark.createDataFrame(rows[300:], "text string, label int"), trees)
    assert sum(r.kept == bool(r.label) for r in held_out.collect()) > 95


def test_constrained_scores_are_monotonic():
    rng = np.random.default_rng(1)
    x = rng.random((3000, 3))
    y = ((x[:, 0] + 0.3 * np.sin(20 * x[:, 0]) - x[:, 1] + 0.3 * rng.random(3000)) > 0.1).astype(float)
    trees = boosted_trees.train(x, y, [1, -1, 0])
    line = np.linspace(0, 1, 300)
    for row in rng.random((30, 3)):
        for feature, sign in ((0, 1), (1, -1)):
            rows = np.repeat(row[None], len(line), 0)
            rows[:, feature] = line
            assert (np.diff(trees.score(rows)) * sign >= -1e-12).all()
    assert ((trees.score(x) > 0.5) == y).mean() > 0.85
