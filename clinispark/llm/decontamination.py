"""Removal of documents that quote benchmark items, found through suffix arrays of the documents."""

from __future__ import annotations

from collections import defaultdict
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinispark.llm.frames import column, others, utf8, with_computed

#: Words of benchmark text that go to the executors at once; more text is searched in several blocks.
BLOCK_WORDS = 2_000_000
#: Document words in one suffix array, about.
SHARD_WORDS = 1 << 20
#: A-Z in lower case, other ASCII characters that are no letters or digits as spaces.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def words(text: bytes | None) -> list[bytes]:
    """Lower-cased (A-Z) runs of ASCII letters and digits and of any non-ASCII characters."""
    return (text or b"").translate(WORD_BYTES).split()


class TestSuffixes:
    """The sought suffixes of some benchmark items, as rows of word numbers.

    An item's suffixes are sought to a depth of ``window`` words, from every
    word that has as many after it; an item of fewer words is sought whole.
    """

    def __init__(self, items: list[tuple[str | None, bytes]], window: int):
        self.window = window
        self.number: dict[bytes, int] = {}
        found = defaultdict(set)
        for item, text in items:
            ids = [self.number.setdefault(w, len(self.number) + 1) for w in words(text)]
            for start in range(max(len(ids) - window, 0) + 1 if ids else 0):
                found[tuple(ids[start:start + window])].add(item)
        self.items = [sorted(x for x in v if x is not None) for v in found.values()]
        self.lengths = np.array([len(k) for k in found], np.int64)
        self.rows = np.zeros((len(found), window), ">u4")
        for row, ids in zip(self.rows, found, strict=True):
            row[:len(ids)] = ids
        # Only document suffixes that start like a sought one can match it.
        self.lead = min(2, int(self.lengths.min())) if found else 1
        self.starts = np.unique(self._leads(self.rows[:, 0], self.rows[:, self.lead - 1]))

    @staticmethod
    def _leads(first: np.ndarray, last: np.ndarray) -> np.ndarray:
        return first.astype(np.int64) << 32 | last

    def locate(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """Every place in ``texts``, laid end to end, where a sought suffix occurs.

        Returns the places' first words and the numbers of the suffixes.
        """
        total = sum(map(len, texts))
        ids = np.zeros(total + len(texts) * self.window, np.int64)
        start = 0
        for t in texts:  # between texts lie zeros, which match no word
            ids[start:start + len(t)] = np.fromiter(map(self.number.get, t, repeat(0)), np.int64, len(t))
            start += len(t) + self.window
        if not total or not len(self.rows):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        known = np.flatnonzero(ids)
        leads = self._leads(ids[known], ids[known + self.lead - 1])
        near = np.minimum(np.searchsorted(self.starts, leads), len(self.starts) - 1)
        at = known[self.starts[near] == leads]
        keys = _text_keys(np.lib.stride_tricks.sliding_window_view(ids, self.window)[at])
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        low = np.searchsorted(keys, _text_keys(self.rows), "left")
        ends = self.rows.copy()
        ends[np.arange(self.window) >= self.lengths[:, None]] = 0xFFFFFFFF
        high = np.searchsorted(keys, _text_keys(ends), "right")
        n = high - low
        suffix = np.repeat(np.arange(len(n)), n)
        place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)
        return at[order[place]], suffix


def _text_keys(rows: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that sort like the rows."""
    return np.ascontiguousarray(rows, ">u4").view(f"S{4 * rows.shape[1]}").ravel()


def _shards(texts: list[list[bytes]]):
    """Runs of whole texts of about ``SHARD_WORDS`` words."""
    start = n = 0
    for i, t in enumerate(texts):
        n += len(t)
        if n >= SHARD_WORDS:
            yield start, i + 1
            start, n = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def _matches(texts: list[list[bytes]], sought: TestSuffixes) -> list[tuple[list, set]]:
    """Per text its longest verbatim matches ``(first word, words)`` and the items they come from."""
    out = [([], set()) for _ in texts]
    for first, last in _shards(texts):
        part = texts[first:last]
        place, suffix = sought.locate(part)
        starts = np.cumsum([0] + [len(t) + sought.window for t in part])
        order = np.argsort(place, kind="stable")
        owner = np.searchsorted(starts, place[order], "right") - 1
        begin = place[order] - starts[owner]
        for i, b, s in zip(owner.tolist(), begin.tolist(), suffix[order].tolist(), strict=True):
            spans, items = out[first + i]
            items.update(sought.items[s])
            _add_span(spans, b, b + int(sought.lengths[s]))
    return out


def _add_span(spans: list[list[int]], begin: int, end: int) -> None:
    """Add a span to sorted, separate spans; it begins no earlier than the last one."""
    if spans and begin <= spans[-1][1]:
        spans[-1][1] = max(spans[-1][1], end)
    else:
        spans.append([begin, end])


def _merged(spans: list[list[int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for begin, end in sorted(spans):
        _add_span(out, begin, end)
    return out


def _blocks(benchmark: DataFrame, item: str, text: str):
    """The benchmark in blocks of about ``BLOCK_WORDS`` words."""
    block, n = [], 0
    rows = benchmark.select(column(item).cast("string").alias("i"), column(text).cast("binary").alias("t"))
    for row in rows.toLocalIterator():
        block.append((row.i, bytes(row.t or b"")))
        n += len(words(block[-1][1]))
        if n >= BLOCK_WORDS:
            yield block
            block, n = [], 0
    yield block


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame, text: str = "text",
                      item: str = "item_id", item_text: str = "text", window: int = 13,
                      keep: list[str] | None = None) -> DataFrame:
    """Add what each document shares verbatim with the benchmark.

    New columns: ``n_words``, ``n_hit`` (words inside any occurrence of
    ``window`` consecutive words of an item, or of a whole shorter item),
    ``items`` (the ids, as text, of the items found, sorted) and ``matches``
    (``start, length`` in words of the longest verbatim matches).

    Every task builds suffix arrays over the words of its documents, in shards
    of bounded size, and binary-searches all suffixes of the benchmark in them,
    so documents are never shuffled.  The benchmark travels in blocks of
    bounded size, one pass in the same stage for each.  Null and empty texts
    have no words and no matches; items without an id are searched but not
    listed; an empty benchmark matches nothing.
    """
    found = documents
    context = documents.sparkSession.sparkContext
    kept = others(documents, ["n_words", "n_hit", "items", "matches"])
    kept = [c for c in kept if keep is None or c in keep]
    schema = "n_words long, n_hit long, items array<string>, matches array<struct<start:long,length:long>>"
    for number, block in enumerate(_blocks(benchmark, item, item_text)):
        sent = context.broadcast(block)

        def compute(texts, *before, sent=sent, ready=[]):
            if not ready:  # prepared once per task
                ready.append(TestSuffixes(sent.value, window))
            split = [words(t) for t in utf8(texts)]
            made = _matches(split, ready[0])
            if before:
                for (spans, items), old_items, old in zip(made, *(b.to_pylist() for b in before), strict=True):
                    items.update(old_items)
                    spans[:] = _merged(spans + [[m["start"], m["start"] + m["length"]] for m in old])
            return ([len(t) for t in split], [sum(e - b for b, e in spans) for spans, _ in made],
                    [sorted(items) for _, items in made],
                    [[{"start": b, "length": e - b} for b, e in spans] for spans, _ in made])

        inputs = [text, "items", "matches"] if number else [text]
        found = with_computed(found, inputs, compute, schema, list({*kept, text}))
    return found.select(*map(column, kept), "n_words", "n_hit", "items", "matches")


def contaminated(n_hit: Column, n_words: Column, one_in: int = 20) -> Column:
    """Whether at least one in ``one_in`` words of a document is shared with benchmark items."""
    return (n_hit > 0) & (n_hit * one_in >= n_words)


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, text: str = "text",
                      **settings) -> DataFrame:
    """``documents`` without those in which at least one word in twenty is benchmark text."""
    found = documents.withColumn("__text", column(text))
    found = benchmark_overlap(found, benchmark, "__text", **settings)
    bad = contaminated(F.col("n_hit"), F.col("n_words"))
    return found.where(~bad).select(*map(column, documents.columns))
