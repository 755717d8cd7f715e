"""Quality rules: document statistics, two fixed limits, and boosted trees over the statistics."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinispark.llm import boosted_trees
from clinispark.llm.frames import WHITE_SPACE, column, utf8, with_computed

#: Characters that count as symbols.
SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: What the trees look at, and whether the score may only rise (1) or fall (-1) with it.
FEATURES = {
    "log_words": 0, "word_length": 0, "symbols_per_word": -1, "dup_line_share": -1, "repeat_share": -1,
    "upper_share": -1, "digit_share": 0, "punctuation_share": 0, "words_per_line": 0, "distinct_share": 0,
    "short_word_share": 0, "top_word_share": 0,
}
BLOCK = 1 << 20


def _byte_counts(text: bytes) -> np.ndarray:
    view, counts = np.frombuffer(text, np.uint8), np.zeros(256, np.int64)
    for start in range(0, len(view), BLOCK):
        counts += np.bincount(view[start:start + BLOCK], minlength=256)
    return counts


def repeated_words(ids: np.ndarray, window: int = 3) -> int:
    """Words inside runs of ``window`` words that occur twice or more."""
    n = len(ids) - window + 1
    if n < 2:
        return 0
    keys = ids[:n].astype(np.int64)
    for i in range(1, window):  # renumbered each time, so that keys never overflow
        keys = np.unique(keys * (int(ids.max()) + 1) + ids[i:n + i], return_inverse=True)[1]
    again = np.bincount(keys)[keys] > 1
    covered = np.zeros(len(ids), bool)
    for i in range(window):
        covered[i:n + i] |= again
    return int(covered.sum())


UPPER, DIGITS = slice(65, 91), slice(48, 58)
LETTERS = np.array([*range(65, 91), *range(97, 123)])
PUNCTUATION = np.frombuffer(b"!?.,;:'\"-()", np.uint8)
SYMBOL_BYTES = np.frombuffer(SYMBOLS.encode(), np.uint8)
WHITE = np.frombuffer(WHITE_SPACE.encode(), np.uint8)


def statistics(text: bytes | None) -> tuple[list[int], list[float]]:
    """The ``COUNTS`` and ``FEATURES`` of a UTF-8 text.

    Words are runs of anything but ASCII white space.  ``n_dup_lines`` counts
    lines with a word that equal an earlier line; ``n_repeat_words`` the words
    in 3-word runs that occur twice or more.
    """
    text = text or b""
    words = text.split()
    at = _byte_counts(text)
    n = len(words)
    word_chars = int(at.sum() - at[128:192].sum() - at[WHITE].sum())
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    numbers = {w: i for i, w in enumerate(dict.fromkeys(words))}
    ids = np.fromiter(map(numbers.__getitem__, words), np.int64, n)
    lengths = np.fromiter(map(len, words), np.int64, n)
    n_symbols, dup_lines, repeats = int(at[SYMBOL_BYTES].sum()), len(lines) - len(set(lines)), repeated_words(ids)
    per_word, chars = 1 / max(n, 1), max(word_chars, 1)
    return [n, word_chars, n_symbols, dup_lines, repeats], [
        np.log1p(n), word_chars * per_word, n_symbols * per_word, dup_lines / max(len(lines), 1), repeats * per_word,
        at[UPPER].sum() / max(at[LETTERS].sum(), 1), at[DIGITS].sum() / chars, at[PUNCTUATION].sum() / chars,
        n / max(len(lines), 1), len(numbers) * per_word, (lengths <= 3).sum() * per_word,
        np.bincount(ids).max() * per_word if n else 0.0]


def fit(examples: DataFrame, text: str = "text", label: str = "label",
        settings: boosted_trees.Settings = boosted_trees.Settings()) -> boosted_trees.Trees:
    """Train the trees on ``examples``, which the caller keeps to a bounded number of rows.

    Statistics are computed on the executors; only they come to the driver.
    Rows with a null label are left out.
    """
    def compute(texts):
        return ([np.array(statistics(t)[1]).tobytes() for t in utf8(texts)],)

    rows = with_computed(examples.where(column(label).isNotNull())
                         .select(column(text).alias("t"), column(label).cast("int").alias("y")),
                         ["t"], compute, "x binary", ["y"])
    data = sorted((bytes(r.x), r.y) for r in rows.toLocalIterator())
    return boosted_trees.train(np.array([np.frombuffer(x) for x, _ in data]), np.array([y for _, y in data], float),
                               list(FEATURES.values()), settings)


def base_failed(least_words: int = 50, repeat_percent: int = 50) -> Column:
    """Too few words, or too many of them inside repeated runs."""
    return ((F.col("n_words") < least_words)
            | (100 * F.col("n_repeat_words") > repeat_percent * F.col("n_words")))


def with_quality_rules(documents: DataFrame, trees: boosted_trees.Trees, text: str = "text",
                       threshold: float = 0.5, keep: list[str] | None = None) -> DataFrame:
    """Add the ``COUNTS``, ``score``, ``base_failed`` and ``kept``.

    A document is kept if it passes :func:`base_failed` and the trees score its
    statistics at ``threshold`` or more.  Null and empty texts have no words, so
    they fail the base rules.  Existing columns of these names are replaced.
    """
    sent = documents.sparkSession.sparkContext.broadcast(vars(trees))  # plain arrays, which workers can read without this library

    def compute(texts):
        made = [statistics(t) for t in utf8(texts)]
        counts = np.array([c for c, _ in made], np.int64).reshape(-1, len(COUNTS))
        scores = boosted_trees.Trees(**sent.value).score(np.array([f for _, f in made]).reshape(-1, len(FEATURES)))
        return [*(x.tolist() for x in counts.T), scores.tolist()]

    schema = ", ".join(f"{c} long" for c in COUNTS) + ", score double"
    keep = [c for c in keep or documents.columns if c.lower() not in ("base_failed", "kept")]
    return (with_computed(documents, [text], compute, schema, keep)
            .withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold)))
