import random
import re

from clinispark.llm import decontamination
from tests.llm.rows import documents, empty, frame

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(rows, items, window=13):
    out = {}
    for i, text, *_ in rows:
        w, hit, found = words(text), set(), set()
        for item, item_text in items:
            v = words(item_text)
            n = min(len(v), window)
            for start in range(len(v) - n + 1 if v else 0):
                for at in range(len(w) - n + 1):
                    if w[at:at + n] == v[start:start + n]:
                        hit.update(range(at, at + n))
                        found.add(item)
        out[i] = (len(w), len(hit), sorted(str(x) for x in found if x is not None))
    return out


def benchmark_rows(rows):
    """Items made up from document passages, plus short, empty and unrelated ones."""
    r = random.Random(5)
    long_ones = [t for _, t, *_ in rows if t and 30 < len(words(t)) < 500]
    items = []
    for i, t in enumerate(r.sample(long_ones, 8)):
        w = words(t)
        at = r.randint(0, len(w) - 20)
        items.append((i, " , ".join(w[at:at + r.choice([13, 16, 20])]).upper().replace("SS", "ß").replace("É", "é")))
    return items + [(8, None), (9, "?!"), (10, "two words"), (11, "a b c a b c a b c a b c a b c"), (3, "nothing"),
                    (None, items[0][1]), (12, "word")]


def test_against_plain_python(spark, monkeypatch):
    rows = documents()
    items = benchmark_rows(rows)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block in (2_000_000, 25):
        monkeypatch.setattr(decontamination, "BLOCK_WORDS", block)
        monkeypatch.setattr(decontamination, "SHARD_WORDS", block)
        got = decontamination.benchmark_overlap(frame(spark), benchmark).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got} == expected(rows, items)
        assert all(sum(m.length for m in r.matches) == r.n_hit for r in got)
    assert sum(r.n_hit > 0 for r in got) >= 8


def test_contaminated_documents_go(spark):
    passage = " ".join(f"w{i}" for i in range(13))
    rows = [(1, passage + " x" * 247, *[None] * 5), (2, passage + " x" * 248, *[None] * 5), (3, None, *[None] * 5)]
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    kept = decontamination.drop_contaminated(frame(spark, rows), benchmark)
    assert kept.columns == frame(spark, rows).columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3]


def test_empty_tables(spark):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert {r.n_hit for r in decontamination.benchmark_overlap(frame(spark), benchmark).collect()} == {0}
    assert decontamination.benchmark_overlap(empty(spark), benchmark).collect() == []
