import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest

from clinispark.llm.collocations import _filter, _numbered, mine_phrases
from tests.llm.rows import SCHEMA, empty, frame


def rows():
    """Made-up texts: few words, recurring phrases, odd characters inside words, and copies."""
    r = random.Random(3)
    words = ["a", "b", "The", "of", "é", "x\x01y", "x", "tt", "-", "~"]
    phrases = ["New York City", "a a a", "of the x\x01y tt", "one two three four five six", "zz"]
    texts = []
    for i in range(150):
        parts = [r.choice(phrases) if r.random() < 0.4 else r.choice(words) for _ in range(r.randint(1, 30))]
        texts.append("".join(p + r.choice([" ", " ", " ", "\t", "  ", ". ", "\n", ",", "\r"]) for p in parts))
    texts += [None, "", " ", ".", texts[3], texts[3]]
    langs = ["en", "de", None, "und"]
    return [(i, t, langs[i % 7 % 4], None, 1, 0.5, "clash") for i, t in enumerate(texts)]


def expected(rows, longest, min_count, top):
    counts, n = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for i in range(len(words)):
                for k in range(1, longest + 1):
                    if i + k <= len(words):
                        counts[lang][tuple(words[i:i + k])] += 1
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        found = []
        for p, a in candidates.items():
            inside = any(len(q) > len(p) and b >= a and any(q[i:i + len(p)] == p for i in range(len(q)))
                         for q, b in candidates.items())
            if not inside:
                score, k = min((1000 * a * n[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, n[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("longest, min_count, top, group_size",
                         [(5, 8, 2000, 1 << 18), (5, 3, 40, 3), (3, 20, 2000, 10), (2, 5, 2000, 10)])
def test_equals_counting_every_phrase(spark, longest, min_count, top, group_size):
    found = mine_phrases(frame(spark, rows()), longest=longest, min_count=min_count, top=top, group_size=group_size)
    got = sorted(map(tuple, found.collect()))
    assert got == expected(rows(), longest, min_count, top)
    assert len(got) > 20


def test_counts_beyond_64_bits_are_exact(spark):
    from clinispark.llm.collocations import scored

    a, n = 3_000_000_000_000, 15_000_000_000_001
    phrases = spark.createDataFrame([("en", "x", 1, a + 1), ("en", "y", 1, a + 2), ("en", "x y", 2, a)],
                                    "lang string, phrase string, words int, a long")
    row = scored(phrases, spark.createDataFrame([("en", n)], "lang string, n long")).first()
    assert row.score == 1000 * a * n // ((a + 1) * (a + 2))


def test_an_empty_table_has_no_phrases(spark):
    assert mine_phrases(empty(spark)).count() == 0
    assert mine_phrases(spark.createDataFrame([(1, None, None, None, 1, 0.5, "")], SCHEMA)).count() == 0


def test_splitting_texts_makes_no_python_object_for_each_word():
    r = random.Random(5)
    texts = [" ".join(f"w{r.randrange(20_000)}" for _ in range(50_000)).encode() for _ in range(20)]
    tracemalloc.start()
    try:
        at, words = _numbered(texts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 5 * sum(map(len, texts))
    assert [words[i] for i in at if i] == b" ".join(texts).decode().split()


def test_the_filter_lets_few_rare_pairs_through(spark):
    bits = np.unpackbits(_filter(spark.range(60_000).selectExpr("xxhash64(id) as hash")))
    assert 0 < bits.mean() <= 1 / 64
