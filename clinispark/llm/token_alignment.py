"""Alignment of two tokenizers' tokens over the same texts, and how common each linked pair of tokens is."""

from __future__ import annotations

import hashlib
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinispark.llm.encoders import MEMO, ByteLevelVocabulary, Places, Vocabulary, balanced
from clinispark.llm.frames import ROW, column, others, stored, with_computed

#: Pairs of tokens whose counts are sent to every task, at most (12 bytes each); rarer ones are joined.
COMMON_PAIRS = 1 << 20
#: A linked pair as one number: the first tokenizer's id in the high bits, the second's in the low ones.
ID_BITS = 20
#: What can follow an id in the text of a window's groups: more of its side, the other side, a group, the end.
MARKS = ",|;\n"


def _offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)])


def _flat(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places ``start, start + 1, ...`` of all ranges, one after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


class Windows:
    """Aligned windows: what lies between two anchors, with the token ids of both sides, each aligned once.

    Anchors lie before a space or line feed where tokens of both sides end.  A
    window's bytes and its two tuples of ids determine each other, so the bytes
    serve as the key.  For each window: its numbers of tokens, groups and links,
    its groups as text, and its linked pairs with how often they occur in it.
    """

    def __init__(self, first: ByteLevelVocabulary, second: Vocabulary):
        self.sides = first, second
        self.tokens = [side.tokens() for side in self.sides]
        self.sizes = [np.array(list(map(len, t)), np.int64) for t in self.tokens]
        ids = range(max(map(len, self.tokens)))
        self.names = np.array([f"{i}{mark}" for i in ids for mark in MARKS], object)
        self.clear()

    def clear(self) -> None:
        self.places = Places()
        self.texts: list[str | None] = []
        self.numbers = np.zeros((0, 4), np.int64)
        self.pairs, self.times = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.starts = np.zeros(1, np.int64)

    def of(self, texts: list[str]) -> list[np.ndarray]:
        """The windows of each text; new ones are encoded and aligned."""
        if len(self.places) > MEMO:
            self.clear()
        found = list(map(self.places.of, texts))
        if new := self.places.take_new():
            self._align([p.encode() for p in new], *(side.encode(new) for side in self.sides))
        return found

    def _given_back(self, windows: list[bytes], ids: tuple) -> np.ndarray:
        """Which windows both sides' tokens give back byte by byte."""
        same = np.ones(len(windows), bool)
        for tokens, side in zip(self.tokens, ids):
            joined = [b"".join(map(tokens.__getitem__, i)) for i in side]
            if joined != windows:
                same &= np.fromiter(map(bytes.__eq__, joined, windows), bool, len(windows))
        return same

    def _align(self, windows: list[bytes], *ids: list[list[int]]) -> None:
        same = self._given_back(windows, ids)
        good = [w for w, s in zip(windows, same) if s]
        if len(good) < len(windows):
            ids = [[i for i, s in zip(side, same) if s] for side in ids]
        counts = [np.fromiter(map(len, side), np.int64, len(good)) for side in ids]
        ids = [np.fromiter(chain.from_iterable(side), np.int64, int(n.sum())) for side, n in zip(ids, counts)]
        ends = [np.cumsum(size[i]) for size, i in zip(self.sizes, ids)]
        shared = np.intersect1d(*ends, assume_unique=True)
        window_ends = np.cumsum(np.fromiter(map(len, good), np.int64, len(good)))
        groups = [np.searchsorted(shared, e) for e in ends]
        held = [np.bincount(g, minlength=len(shared)) for g in groups]
        window = np.searchsorted(window_ends, shared)
        n_groups = np.bincount(window, minlength=len(good))
        n_links = np.bincount(window, held[0] * held[1], len(good)).astype(np.int64)

        # Distinct ids of each group, so that a long group without shared ends stays small.
        sides = [np.unique(g << ID_BITS | i, return_counts=True) for g, i in zip(groups, ids)]
        (left, n_left), (right, n_right) = sides
        of_group = np.bincount(right >> ID_BITS, minlength=len(shared))
        at = left >> ID_BITS
        partners = _flat(_offsets(of_group)[at], of_group[at])
        low = (1 << ID_BITS) - 1
        pair = np.repeat(left & low, of_group[at]) << ID_BITS | right[partners] & low
        times = np.repeat(n_left, of_group[at]) * n_right[partners]
        n_pairs = np.zeros(len(windows), np.int64)
        n_pairs[same] = np.bincount(np.repeat(window[at], of_group[at]), minlength=len(good))

        self._keep_texts(same, ids, held, groups, np.cumsum(n_groups) - 1)
        numbers = np.zeros((len(windows), 4), np.int64)
        numbers[same] = np.stack([*counts, n_groups, n_links], 1)
        self.numbers = np.concatenate([self.numbers, numbers])
        self.pairs, self.times = np.concatenate([self.pairs, pair]), np.concatenate([self.times, times])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(n_pairs)])

    def _keep_texts(self, same, ids, held, groups, last_groups) -> None:
        """The groups of each window as text: every id is written with the mark that follows it."""
        before = [_offsets(h) for h in held]
        marks = [np.zeros(len(i), np.int64) for i in ids]
        marks[0][before[0][1:] - 1] = MARKS.index("|")
        marks[1][before[1][1:] - 1] = MARKS.index(";")
        marks[1][before[1][last_groups + 1] - 1] = MARKS.index("\n")
        written = np.empty(sum(map(len, ids)), object)
        for side, others in ((0, before[1][groups[0]]), (1, before[0][groups[1] + 1])):
            written[np.arange(len(ids[side])) + others] = self.names[ids[side] * len(MARKS) + marks[side]]
        texts = iter("".join(written.tolist()).split("\n"))
        self.texts += [next(texts) if s else None for s in same.tolist()]


class Aligner:
    """Per text: its tokens of both sides, groups and links, a digest of the groups, and its distinct pairs."""

    def __init__(self, first: str, second: str, folder: str | None):
        self.names, self.folder, self.windows = (first, second), folder, None

    def __call__(self, texts):
        if self.windows is None:
            first, second = self.names
            self.windows = Windows(ByteLevelVocabulary(first, self.folder), Vocabulary(second, self.folder))
        made = [None] * len(texts)
        for places, batch in balanced(" " + t if t else "" for t in texts.to_pylist()):
            for i, found in zip(places, self.windows.of(batch), strict=True):
                made[i] = self._add(made[i], found)
        return tuple(map(list, zip(*map(self._finish, made)))) if made else ([],) * 7

    def _add(self, sums, found: np.ndarray):
        """Add a slice of a text to what was summed up for it so far."""
        w = self.windows
        if sums is None:
            sums = [np.zeros(4, np.int64), None, True, [], []]
        if not len(found):
            return sums
        texts = [w.texts[i] for i in found.tolist()]
        if None in texts:
            sums[2] = False
        if not sums[2]:
            return sums
        sums[0] = sums[0] + w.numbers[found].sum(0)
        digest = sums[1]
        if digest is None:
            digest = sums[1] = hashlib.sha256()
        else:
            digest.update(b";")
        digest.update(";".join(texts).encode())
        at = _flat(w.starts[found], w.starts[found + 1] - w.starts[found])
        pairs, where = np.unique(w.pairs[at], return_inverse=True)
        sums[3].append(pairs)
        sums[4].append(np.bincount(where, w.times[at], len(pairs)).astype(np.int64))
        return sums

    @staticmethod
    def _finish(sums):
        numbers, digest, good, pairs, times = sums or [None, None, False, [], []]
        if not good or digest is None:
            return 0, 0, 0, 0, "", b"", b""
        if len(pairs) > 1:
            pairs, where = np.unique(np.concatenate(pairs), return_inverse=True)
            times = np.bincount(where, np.concatenate(times), len(pairs)).astype(np.int64)
        else:
            pairs, times = pairs[0], times[0]
        return (*numbers.tolist(), digest.hexdigest(), np.diff(pairs, prepend=0).tobytes(), times.tobytes())


def _pair_counts(rows: DataFrame) -> DataFrame:
    """``pair, n``: in how many texts each pair is linked."""
    def run(batches):
        for batch in batches:
            found = [np.cumsum(np.frombuffer(p, np.int64)) for p in batch.column(0).to_pylist()]
            pairs, n = np.unique(np.concatenate([np.zeros(0, np.int64), *found]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n.astype(np.int64))], ["pair", "n"])

    return rows.select("__pairs").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def _scores(common, best):
    """Compute, per text, the links whose count is the best of their first id, the counts' sum, and the pairs left."""
    def compute(pairs, times):
        known, n = common.value
        n_best, sums, rest = [], [], []
        for p, t in zip(pairs.to_pylist(), times.to_pylist(), strict=True):
            p, t = np.cumsum(np.frombuffer(p, np.int64)), np.frombuffer(t, np.int64)
            at = np.minimum(np.searchsorted(known, p), max(len(known) - 1, 0))
            hit = known[at] == p if len(known) else np.zeros(len(p), bool)
            count = n[at[hit]]
            n_best.append(int(t[hit][count == best.value[p[hit] >> ID_BITS]].sum()))
            sums.append(int((t[hit] * count).sum()))
            rest.append([{"pair": a, "times": b} for a, b in zip(p[~hit].tolist(), t[~hit].tolist())])
        return n_best, sums, rest

    return compute


def align_tokens(documents: DataFrame, first: str, second: str, text: str = "text", folder: str | None = None,
                 keep: list[str] | None = None, common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """Add the alignment of two tokenizers' tokens for each text.

    ``first`` is a byte-level vocabulary (``.json``), ``second`` a sentencepiece
    ``.model``; both get the text with a space before it, special tokens' names
    being plain text.  Places where tokens of both end cut them into groups; all
    pairs of tokens in a group are linked, and a pair's count is the number of
    texts that link it.  New columns: ``n_a``, ``n_b`` (tokens), ``n_groups``,
    ``n_links``, ``n_best`` (links whose count is the highest of their first
    id), ``count_sum`` (counts summed over links) and ``groups_sha256`` (digest of
    ``a1,a2|b1;a3|b2,b3``).

    Every text is tokenised once.  Counts of the ``common_pairs`` most frequent
    pairs go to every task, a table of bounded size; links of rarer pairs, none
    of which can be a hot key, are joined.  Null and empty texts, and those
    that the tokens don't give back byte by byte, have zeros and an empty
    digest.  Existing columns named like the new ones are replaced; ``keep``
    names the others to return (default: all).
    """
    numbers = ["n_a", "n_b", "n_groups", "n_links"]
    new = [*numbers, "n_best", "count_sum", "groups_sha256"]
    kept = [c for c in others(documents, new) if keep is None or c in keep]
    rows = documents.select(*map(column, dict.fromkeys([*kept, text]))).withColumn(ROW, F.monotonically_increasing_id())
    schema = ", ".join(f"{n} long" for n in numbers) + ", groups_sha256 string, __pairs binary, __times binary"
    rows = stored(with_computed(rows, [text], Aligner(first, second, folder), schema, [*kept, ROW]),
                  "token-pairs", compression="zstd")

    counts = stored(_pair_counts(rows), "pair-counts")
    context = documents.sparkSession.sparkContext
    top = counts.orderBy(F.desc("n"), "pair").limit(common_pairs).toArrow().sort_by("pair")
    common = context.broadcast(tuple(top[c].to_numpy() for c in ("pair", "n")))
    per_id = counts.groupBy(F.shiftright("pair", ID_BITS).alias("id")).agg(F.max("n").alias("n")).toArrow()
    highest = np.zeros(1 << ID_BITS, np.int64)
    highest[per_id["id"].to_numpy()] = per_id["n"].to_numpy()
    best = context.broadcast(highest)

    scored = with_computed(rows, ["__pairs", "__times"], _scores(common, best),
                           "n_best long, count_sum long, __rest array<struct<pair: long, times: long>>",
                           [*kept, ROW, *numbers, "groups_sha256"])
    scored = stored(scored, "token-links", compression="zstd")
    rare = (scored.select(ROW, F.inline("__rest")).join(counts, "pair")
            .join(counts.groupBy(F.shiftright("pair", ID_BITS).alias("id")).agg(F.max("n").alias("best")),
                  F.shiftright("pair", ID_BITS) == F.col("id"))
            .groupBy(F.col(ROW).alias("__row")).agg(
                F.sum(F.when(F.col("n") == F.col("best"), F.col("times")).otherwise(0)).alias("__best"),
                F.sum(F.col("times") * F.col("n")).alias("__sum")))
    total = scored.join(rare, F.col(ROW) == F.col("__row"), "left")
    return total.select(*map(column, kept), *numbers,
                        (F.col("n_best") + F.coalesce("__best", F.lit(0))).alias("n_best"),
                        (F.col("count_sum") + F.coalesce("__sum", F.lit(0))).alias("count_sum"), "groups_sha256")
