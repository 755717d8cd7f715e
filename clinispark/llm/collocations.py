"""Phrases whose words go together: counted in suffix subtrees that are built group by group."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clinispark.llm.frames import column, stored, utf8
from clinispark.session import setting

#: Bytes that end a piece of text, and A-Z: no phrase crosses the former, the latter are lower-cased.
BREAK = b"."
TABLE = bytes(BREAK[0] if c in b".,;:!?\n\x0b\x0c\r" else 32 if c == 9 else c + 32 if 65 <= c <= 90 else c
              for c in range(256))
#: Bytes of text that a task counts at once, about.
CHUNK = 1 << 24
#: Bytes of the batches in which tasks get the texts, and rows of those they return: neither side holds more at once.
BATCH_BYTES = "4m"
BATCH_ROWS = 1 << 16
#: Distinct suffixes in one group, about: bounds the memory that builds a subtree.
GROUP_SUFFIXES = 1 << 18
#: Bits of the filter of frequent words or pairs, at most: what it wrongly lets through is counted exactly later.
FILTER_BITS = 1 << 27
FILTER_PART = 1 << 20
#: Bits for each frequent word or pair, while there is room: of the rare ones, at most one in so many gets through.
BITS_EACH = 64


def _chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, list[str]]]:
    """``lang, word numbers, words`` of the batches' texts; number 0 stands between two pieces."""
    held: dict[str, list[bytes]] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(batch.column("lang"), batch.column("text").cast(pa.large_binary())):
            if text := text.as_py():
                held.setdefault(lang.as_py(), []).append(text)
                size += len(text)
            if size >= CHUNK:
                yield from _emptied(held)
                size = 0
    yield from _emptied(held)


def _emptied(held: dict[str, list[bytes]]) -> Iterator[tuple[str, np.ndarray, list[str]]]:
    for lang in list(held):
        yield lang, *_numbered(held.pop(lang))


def _numbered(texts: list[bytes]) -> tuple[np.ndarray, list[str]]:
    """Split in Arrow: a Python object for each word would take several times the memory of the texts."""
    text = b"\n".join([b"", *texts, b""]).translate(TABLE).replace(BREAK, b" . ")[1:-1]
    whole = pa.Array.from_buffers(pa.large_string(), 1, [None, pa.py_buffer(np.array([0, len(text)])), pa.py_buffer(text)])
    found = pc.ascii_split_whitespace(whole).values.dictionary_encode()
    return found.indices.to_numpy(), [w.decode("utf-8", "replace") for w in utf8(found.dictionary)]


def _phrases(rows: np.ndarray, words: pa.Array) -> pa.Array:
    """The words that each row numbers, joined by spaces; those that are null are left out."""
    return pc.binary_join_element_wise(*(words.take(pa.array(r)) for r in rows.T), " ", null_handling="skip")


# --------------------------------------------------------------------------- filter of frequent words and pairs
def _hashes(lang: str, words) -> np.ndarray:
    """The words' hashes, as Spark's ``xxhash64(lang, word)`` gives them."""
    seed = xxhash.xxh64_intdigest(lang, 42)
    return np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in words), np.uint64, len(words))


def _pair_hashes(hashes: np.ndarray, at: np.ndarray, places: np.ndarray) -> np.ndarray:
    """A hash for the word at each of ``places`` and the next one."""
    with np.errstate(over="ignore"):
        x = hashes[at[places]] * np.uint64(3) + hashes[at[places + 1]]
        x = (x ^ x >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15)
        return x ^ x >> np.uint64(29)


def _filter(hashes: DataFrame) -> np.ndarray:
    """An array with a bit for each of ``hashes`` (column ``hash``); each part of it is built by a task."""
    bits = FILTER_PART
    while bits < min(FILTER_BITS, BITS_EACH * hashes.count()):
        bits *= 2

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        part = np.zeros(FILTER_PART, bool)
        part[rows["slot"].to_numpy() % FILTER_PART] = True
        return pd.DataFrame({"part": rows["slot"].iloc[:1] // FILTER_PART, "bits": [np.packbits(part).tobytes()]})

    slots = hashes.select(F.col("hash").bitwiseAND(bits - 1).alias("slot")).distinct()
    out = np.zeros((bits // FILTER_PART, FILTER_PART // 8), np.uint8)
    for row in slots.groupBy(F.floor(F.col("slot") / FILTER_PART)).applyInPandas(build, "part long, bits binary").toLocalIterator():
        out[row.part] = np.frombuffer(row.bits, np.uint8)
    return out.reshape(-1)


def _is_set(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slots = (hashes & np.uint64(8 * len(bits) - 1)).astype(np.int64)
    return bits[slots >> 3] >> (7 - (slots & 7)).astype(np.uint8) & 1 > 0


# --------------------------------------------------------------------------- counts over the texts
def _batches(**columns) -> list[pa.RecordBatch]:
    return pa.table(columns).to_batches(max_chunksize=BATCH_ROWS)


def word_counts(texts: DataFrame) -> DataFrame:
    """``lang, word, n``: how often each word occurs."""
    def run(batches):
        for lang, at, words in _chunks(batches):
            n = np.bincount(at, minlength=len(words))[1:]
            yield from _batches(lang=pa.repeat(lang, len(n)), word=pa.array(words[1:], pa.string()), n=n)

    return texts.mapInArrow(run, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def pair_counts(texts: DataFrame, frequent_words) -> DataFrame:
    """``hash, n``: how often each pair of frequent words occurs within a piece; pairs that share a hash count together."""
    def run(batches):
        for lang, at, words in _chunks(batches):
            hashes = _hashes(lang, words)
            frequent = _is_set(frequent_words.value, hashes)
            frequent[0] = False
            frequent = frequent[at]
            both = np.flatnonzero(frequent[:-1] & frequent[1:])
            found, n = np.unique(_pair_hashes(hashes, at, both), return_counts=True)
            yield from _batches(hash=found.view(np.int64), n=n)

    return texts.mapInArrow(run, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))


def suffixes(texts: DataFrame, frequent_pairs, longest: int) -> DataFrame:
    """``lang, suffix, n``: the two to ``longest`` words from each place of a piece on, as far as pairs are frequent.

    No frequent phrase goes on beyond a rare pair.  Copies are added up in the
    tasks before they are shuffled by the whole suffix, so no key is hot.
    """
    def run(batches):
        for lang, at, words in _chunks(batches):
            starts = np.flatnonzero((at[:-1] > 0) & (at[1:] > 0))
            starts = starts[_is_set(frequent_pairs.value, _pair_hashes(_hashes(lang, words), at, starts))]
            goes_on = np.zeros(len(at) + longest, bool)
            goes_on[starts] = True
            rows, open_ = np.zeros((len(starts), longest), np.int32), np.ones(len(starts), bool)
            rows[:, 0] = at[starts]
            for k in range(1, longest):
                open_ &= goes_on[starts + k - 1]
                rows[open_, k] = at[starts[open_] + k]
            rows = rows[np.lexsort(rows.T[::-1])]
            first = np.flatnonzero(_changes(rows))
            n = np.diff(np.append(first, len(rows)))
            found = _phrases(rows[first], pa.array([None, *words[1:]], pa.string()))
            yield from _batches(lang=pa.repeat(lang, len(n)), suffix=found, n=n)

    found = texts.mapInArrow(run, "lang string, suffix string, n long")
    return found.groupBy("lang", "suffix").agg(F.sum("n").alias("n"))


def _changes(rows: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before."""
    return np.concatenate([np.ones(min(len(rows), 1), bool), (rows[1:] != rows[:-1]).any(1)])


# --------------------------------------------------------------------------- subtrees
def _first_words(phrase, n) -> Column:
    return F.substring_index(phrase, " ", n)


def grouped(leaves: DataFrame, longest: int, group_size: int) -> tuple[DataFrame, DataFrame | None]:
    """``leaves`` with ``prefix`` and ``depth``, its words, so that no prefix has more than ``group_size`` leaves.

    Prefixes start with two words; one with too many leaves is extended by a
    word.  Also returns the counts of the prefixes that were extended.
    """
    rows = leaves.withColumn("prefix", _first_words("suffix", 2)).withColumn("depth", F.lit(2))
    extended = None
    for depth in range(2, longest):
        # At most one prefix for every ``group_size`` leaves.
        large = stored(rows.where(F.col("depth") == depth).groupBy("lang", "prefix")
                       .agg(F.sum("n").alias("a"), F.count(F.lit(1)).alias("leaves"))
                       .where(F.col("leaves") > group_size).select("lang", "prefix", "a"), "large-prefixes")
        if large.isEmpty():
            break
        longer = F.col("a").isNotNull() & (F.col("depth") == depth)
        rows = (rows.join(large, ["lang", "prefix"], "left")
                .withColumn("prefix", F.when(longer, _first_words("suffix", depth + 1)).otherwise(F.col("prefix")))
                .withColumn("depth", F.when(longer, depth + 1).otherwise(F.col("depth"))).drop("a"))
        found = large.select("lang", F.col("prefix").alias("phrase"), F.lit(depth).alias("words"), "a")
        extended = found if extended is None else extended.unionByName(found)
    return rows, extended


def subtree_counts(leaves: DataFrame, longest: int, min_count: int, group_size: int) -> DataFrame:
    """``lang, phrase, words, a``: phrases of two words or more that occur ``min_count`` times.

    Suffixes are grouped by prefix, groups having about ``group_size`` of
    them.  The subtree of a group is its sorted suffixes: a node is a run with
    the same first words, and its count is the total of the leaves in the run.
    """
    def build(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        split = pc.split_pattern(rows["suffix"].chunk(0), " ")
        found = split.flatten().dictionary_encode()
        words = pa.concat_arrays([pa.nulls(1, found.dictionary.type), found.dictionary])
        sizes = pc.list_value_length(split).to_numpy()
        table = np.zeros((len(split), longest + 1), np.int32)
        table[:, 0] = rows["lang"].chunk(0).dictionary_encode().indices
        row = np.repeat(np.arange(len(split)), sizes)
        place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        table[row, place + 1] = found.indices.to_numpy() + 1
        order = np.lexsort(table.T[::-1])
        table, n, depth = table[order], rows["n"].to_numpy()[order], rows["depth"].to_numpy()[order]
        nodes = []
        for size in range(2, longest + 1):
            first = np.flatnonzero(_changes(table[:, :size + 1]))
            total = np.add.reduceat(n, first)
            node = (table[first, size] > 0) & (total >= min_count) & (depth[first] <= size)
            at = first[node]
            nodes.append(pa.table({"lang": rows["lang"].take(pa.array(order[at])),
                                   "phrase": _phrases(table[at, 1:size + 1], words),
                                   "words": np.full(len(at), size, np.int32), "a": total[node]}))
        return pa.concat_tables(nodes)

    rows, extended = grouped(leaves, longest, group_size)
    groups = leaves.count() // group_size + 1
    group = F.pmod(F.xxhash64("lang", "prefix"), F.lit(groups)).alias("group")
    nodes = (rows.select(group, "lang", "suffix", "n", "depth").groupBy("group")
             .applyInArrow(build, "lang string, phrase string, words int, a long"))
    if extended is not None:
        nodes = nodes.unionByName(extended.where(F.col("a") >= min_count))
    return nodes


# --------------------------------------------------------------------------- scores
def scored(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """Add ``l, r, n, score`` to phrases of two words or more, by their lowest-scoring cut."""
    counts = phrases.select("lang", "phrase", "a")
    left, right = (counts.toDF("lang", name, count) for name, count in (("first", "l"), ("rest", "r")))
    cuts = (phrases.where("words > 1").withColumn("k", F.explode(F.expr("sequence(1, words - 1)")))
            .withColumn("first", F.expr("substring_index(phrase, ' ', k)"))
            .withColumn("rest", F.expr("substring_index(phrase, ' ', k - words)"))
            .join(left, ["lang", "first"]).join(right, ["lang", "rest"]).join(totals, "lang"))
    # Products of counts need more than 64 bits.
    score = F.expr("(1000BD * cast(a as decimal(17, 0)) * cast(n as decimal(17, 0)))"
                   " div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    return (cuts.withColumn("score", score).groupBy("lang", "phrase")
            .agg(F.min(F.struct("score", "k", "l", "r", "n", "a", "words")).alias("cut"))
            .select("lang", "phrase", "cut.*").drop("k"))


def within_longer(phrases: DataFrame, share: float = 1.0) -> DataFrame:
    """``lang, phrase`` of the phrases that a longer one holds in at least ``share`` of their occurrences.

    A phrase of one word more is enough to look at: it occurs at least as often as longer ones around it.
    """
    longer = phrases.where("words > 2")
    inner = F.explode(F.array(F.expr("substring_index(phrase, ' ', words - 1)"),
                              F.expr("substring_index(phrase, ' ', 1 - words)")))
    most = longer.select("lang", inner.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("most"))
    return (phrases.join(most, ["lang", "phrase"]).where(F.col("most") >= F.lit(share) * F.col("a"))
            .select("lang", "phrase"))


def mine_phrases(documents: DataFrame, text: str = "text", lang: str = "lang", longest: int = 5,
                 min_count: int = 100, top: int = 2000, group_size: int = GROUP_SUFFIXES) -> DataFrame:
    """Each language's ``top`` phrases whose words go together: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are lower-cased (A-Z) and split into pieces at ``.,;:!?`` and line
    ends, and into words at spaces and tabs.  A phrase has 2 to ``longest`` words
    of one piece and occurs ``a`` >= ``min_count`` times; ``n`` counts all words
    of its language.  Of its cuts into two parts, which occur ``l`` and ``r``
    times, the one with the lowest ``1000 * a * n / (l * r)``, rounded down, gives
    the score; the first of equal ones.  Phrases that a longer one always holds
    are left out.  Ranks go by score, then count, then phrase.

    Words are counted first, then pairs of frequent words, then all suffixes made
    of frequent pairs, in subtrees of bounded size.  Null and empty texts
    have no words; a null language is ``und``.
    """
    spark = documents.sparkSession
    texts = documents.select(column(text).alias("text"), F.coalesce(column(lang), F.lit("und")).alias("lang"))
    with setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES):
        # Rare words matter only for the total, so they are added up before anything is written.
        words = stored(word_counts(texts).groupBy("lang", F.when(F.col("n") >= min_count, F.col("word")).alias("phrase"))
                       .agg(F.sum("n").alias("a")), "word-counts")
        totals = words.groupBy("lang").agg(F.sum("a").alias("n"))
        frequent = words.where("phrase is not null").withColumn("words", F.lit(1))
        known = spark.sparkContext.broadcast(_filter(frequent.select(F.xxhash64("lang", "phrase").alias("hash"))))
        pairs = stored(pair_counts(texts, known).where(F.col("n") >= min_count), "frequent-pairs")
        leaves = stored(suffixes(texts, spark.sparkContext.broadcast(_filter(pairs)), longest), "suffixes")
    phrases = stored(frequent.unionByName(subtree_counts(leaves, longest, min_count, group_size)), "frequent-phrases")
    kept = scored(phrases, totals).join(within_longer(phrases), ["lang", "phrase"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return (kept.withColumn("rank", rank).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
