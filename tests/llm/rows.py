"""Documents made up for the tests: copies, near copies, shared lines and odd texts."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, `n_words` string"


def documents(n=60, seed=1):
    """Random word texts with exact and near copies, lines that recur, nulls and odd texts."""
    r = random.Random(seed)
    vocabulary = ["".join(r.choice("abcdeéß") for _ in range(r.randint(2, 7))) for _ in range(300)]
    shared = [" ".join(r.choices(vocabulary, k=8)) for _ in range(4)]
    texts = []
    for i in range(n):
        lines = [" ".join(r.choices(vocabulary, k=r.randint(1, 14))) for _ in range(r.randint(1, 6))]
        if i % 3 == 0:
            lines.insert(r.randint(0, len(lines)), "  " + r.choice(shared).upper().lower() + "\t")
        texts.append("\n".join(lines))
    texts[7] = texts[8] = texts[9] = texts[3]
    texts[11] = texts[4] + " one more"
    odd = [None, "", "\n", " \t\n\n", "word", "two words", " non breaking space", "x" * 5000,
           "a b c " * 3000, "Tab\tand\x0bfeeds\x0c here\r\n"]
    rows = [(i, t) for i, t in enumerate(texts + odd)]
    r.shuffle(rows)
    return [(i, t, None, [None, "a", "b", "ü", "B"][i % 5], 1, 0.5, "clash") for i, t in rows]


def frame(spark, rows=None, parts=3):
    return spark.createDataFrame(documents() if rows is None else rows, SCHEMA).repartition(parts)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)
