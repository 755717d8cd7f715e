"""Each stage of the corpus pipeline against a plain version of its rule, on the rows the stage before it kept."""

from collections import Counter

import corpus_pipeline
from tests.llm import test_decontamination, test_line_dedup
from tests.llm.test_simhash import plain_fingerprint, plain_groups

words = test_decontamination.words


def quotes_benchmark(text, windows):
    w, hit = words(text), set()
    for n in {len(x) for x in windows}:
        for at in range(len(w) - n + 1):
            if tuple(w[at:at + n]) in windows:
                hit.update(range(at, at + n))
    return bool(hit) and 20 * len(hit) >= len(w)


def test_every_stage_keeps_what_it_should(spark, sf001, monkeypatch):
    inputs = []

    def recorded(stage):
        def run(session, docs, folder):
            inputs.append(docs)
            return stage(session, docs, folder)
        return run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [(n, recorded(f)) for n, f in corpus_pipeline.STAGES])
    mixed = corpus_pipeline.run(spark, sf001)
    assert all(t.columns == inputs[0].columns for t in inputs)
    given, good, lined, single, clean = ({r.doc_id: r.text for r in t.select("doc_id", "text").collect()} for t in inputs)

    assert all(given[i] == t for i, t in good.items())
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect() if r.doc_id in given}
    right = Counter((i in good) == (q == 1) for i, q in labels.items() if q is not None)
    assert right[True] >= 0.9 * sum(right.values())

    assert lined == {i: found[0] for i, found in test_line_dedup.expected(good.items()).items()}

    group = plain_groups({i: plain_fingerprint(t) for i, t in lined.items()}, 2)
    assert len(single) == len(set(group.values())) == len({group[i] for i in single})
    assert all(lined[i] == t for i, t in single.items())

    windows = set()
    for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect():
        w = words(r.text)
        windows.update(tuple(w[i:i + 13]) for i in range(max(len(w) - 13, 0) + 1) if w)
    assert clean == {i: t for i, t in single.items() if not quotes_benchmark(t, windows)}

    taken = Counter()
    for r in mixed.select("doc_id", "text").collect():
        taken[r.doc_id] += len(r.text.split())
        assert r.doc_id in clean
    assert taken and all(n <= 2 * len(clean[i].split()) for i, n in taken.items())
