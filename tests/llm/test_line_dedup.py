import re
from collections import defaultdict

import numpy as np
import pyarrow as pa

from clinispark.llm import line_dedup
from tests.llm.rows import documents, empty, frame


def expected(rows, min_chars=20, min_documents=3):
    holders = defaultdict(set)

    def key(line):
        stripped = re.sub(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "", line)
        return re.sub("[A-Z]", lambda m: m[0].lower(), stripped)

    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= min_chars:
                holders[key(line)].add(i)
    out = {}
    for i, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < min_documents or max(holders[key(x)]) == i]
        out[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def test_against_plain_python(spark):
    rows = documents()
    made = line_dedup.drop_shared_lines(frame(spark))
    assert made.columns == ["doc_id", "text", "lang", "source", "n_chars", "score", "n_words",
                            "n_lines", "n_dropped"]
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in made.collect()}
    assert got == expected(rows)
    assert sum(x[2] for x in got.values()) > 20


def test_many_shards_and_copies(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "SHARD_KEYS", 2)
    monkeypatch.setattr(line_dedup, "TASK_LINES", 5)
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped)
           for r in line_dedup.drop_shared_lines(frame(spark)).collect()}
    assert got == expected(documents())


def test_lines_spread_over_tasks_however_few_are_shared(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "TASK_LINES", 500)

    def probe(batches):
        rows = sum(b.num_rows for b in batches)
        yield pa.RecordBatch.from_arrays([pa.array([rows]), pa.array([0])], ["doc", "line"])

    monkeypatch.setattr(line_dedup, "_probe", probe)
    rows = [(i, f"line number {i:020} that no other text has\n" + "one line that a few texts share" * (i < 3),
             None, None, None, None, None) for i in range(5000)]
    tasks = [r.doc for r in line_dedup.shared_lines(frame(spark, rows)).collect()]
    assert sum(tasks) >= 5003 and max(tasks) < 700


def test_null_keys_keep_their_lines_and_empty_tables_stay_empty(spark):
    line = "a line that four rows share"
    rows = [(None, line, None, None, None, None, None)] + [
        (i, line, None, None, None, None, None) for i in (1, 2, 2)]
    got = sorted((r.doc_id or 0, r.text) for r in line_dedup.drop_shared_lines(frame(spark, rows)).collect())
    assert got == [(0, line), (1, ""), (2, line), (2, line)]
    assert line_dedup.drop_shared_lines(empty(spark)).collect() == []


def test_perfect_hash_is_minimal_and_perfect():
    keys = np.unique(np.random.default_rng(3).integers(0, 1 << 63, 20000).astype(np.uint64))
    index = line_dedup.PerfectHash.build(keys)
    assert sorted(index.place(keys)) == list(range(len(keys)))
