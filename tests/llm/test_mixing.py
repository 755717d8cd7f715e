import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from clinispark.llm import mixing
from tests.llm.rows import documents, empty, frame


def size(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def plain_targets(sizes, weights=(3, 1, 2), share=1.5):
    """Share by weight, again and again, until no source is above twice its size."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    full, budget = {}, share * sum(sizes.values())
    while True:
        rest = [s for s in names if s not in full]
        left = budget - sum(full.values())
        target = {s: left * weight[s] / sum(weight[x] for x in rest) for s in rest}
        over = {s: 2 * sizes[s] for s in rest if target[s] > 2 * sizes[s]}
        if not over:
            return full | target
        full |= over


@pytest.mark.parametrize("range_rows", [5000, 3])
def test_targets_and_exact_budgets(spark, monkeypatch, range_rows):
    monkeypatch.setattr(mixing, "RANGE_ROWS", range_rows)
    rows = documents()
    sizes, taken = defaultdict(int), defaultdict(int)
    source = {i: s for i, _, _, s, *_ in rows}
    for i, t, *_ in rows:
        sizes[source[i]] += size(t)
    targets = plain_targets(sizes)
    got = mixing.mix_sources(frame(spark)).collect()
    assert {r.doc_id: r.size for r in got} == {i: size(t) for i, t, *_ in rows}
    for r in got:
        assert r.source_size == sizes[source[r.doc_id]]
        assert r.target == pytest.approx(targets[source[r.doc_id]])
        assert 0 <= r.taken <= 2 * r.size
        taken[source[r.doc_id]] += r.taken
    assert all(abs(taken[s] - targets[s]) <= 1 for s in sizes)
    again = mixing.mix_sources(frame(spark, parts=5)).collect()
    assert {r.doc_id: r.taken for r in again} == {r.doc_id: r.taken for r in got}


def test_mixed_documents_hold_exactly_the_taken_words(spark):
    texts = {i: t for i, t, *_ in documents()}
    taken = {r.doc_id: r.taken for r in mixing.mix_sources(frame(spark)).collect() if r.taken}
    mixed = mixing.mixed_documents(frame(spark)).collect()
    got = defaultdict(int)
    for r in mixed:
        got[r.doc_id] += size(r.text)
        assert texts[r.doc_id].startswith(r.text)
    assert got == taken


def test_repeated_rows_null_keys_and_empty_tables(spark):
    rows = [(None, "a b c", None, None, 1, None, None)] * 2 + [(1, None, None, "x", 1, None, None)] * 2
    got = mixing.mix_sources(frame(spark, rows)).collect()
    assert len(got) == 4 and sum(r.taken for r in got) == 9
    assert mixing.mix_sources(empty(spark)).collect() == []
    assert mixing.mixed_documents(empty(spark)).collect() == []


def test_mixed_documents_take_rows_without_a_key_of_their_own_as_planned(spark):
    rows = [(None, "a b c", None, "x", 1, None, None)] * 2 + [(1, "d e f", None, "x", 1, None, None)] * 3
    rows += [(2, "g h", None, "y", 1, None, None)] * 2
    planned, got = defaultdict(int), defaultdict(int)
    for r in mixing.mix_sources(frame(spark, rows)).collect():
        planned[r.doc_id] += r.taken
    for r in mixing.mixed_documents(frame(spark, rows)).collect():
        got[r.doc_id] += size(r.text)
    assert got == planned and sum(got.values()) == 28


def test_word_count(spark):
    df = frame(spark).select("text", mixing.word_count(F.col("text")).alias("n"))
    assert all(r.n == size(r.text) for r in df.collect())
