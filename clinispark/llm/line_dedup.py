"""Removal of lines that many documents share, through a sharded minimal perfect hash index."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clinispark.llm.frames import WHITE_SPACE, column, others, stored, utf8, with_computed

#: Keys in one shard of the index, about: bounds the memory that builds or probes a shard.
SHARD_KEYS = 1 << 18
#: Lines that one task looks up, about: a shard that more lines ask for is copied to more tasks.
TASK_LINES = 1 << 18
GAMMA, MAX_LEVELS = 2.0, 32
WHITE = WHITE_SPACE.encode()
#: Binary columns only: Spark sizes Arrow batches row by row, which is slow with arrays.
INDEX = "slots binary, bits binary, prints binary, counts binary, keepers binary"


def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """A fresh hash of each key for every level (finaliser of splitmix64)."""
    with np.errstate(over="ignore"):
        x = keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
        x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
        return ((x ^ x >> np.uint64(31)) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Minimal perfect hash of distinct 64-bit keys: a cascade of bit arrays.

    A key's place is the rank of its bit in the first level where no other key
    shares its slot.  ``place`` answers -1 for most keys that were not indexed;
    the rest get the place of another key, which a fingerprint tells apart.
    """

    def __init__(self, slots: list[int], bits: np.ndarray):
        self.slots, self.bits = slots, bits
        self.ranks = np.cumsum(bits, dtype=np.int64) - 1

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        slots, levels = [], []
        while len(keys):
            if len(slots) == MAX_LEVELS:
                raise ValueError("the keys of a perfect hash must be distinct")
            size = max(64, int(GAMMA * len(keys)))
            at = _slots(keys, len(slots), size)
            alone = np.bincount(at, minlength=size) == 1
            slots.append(size)
            levels.append(alone)
            keys = keys[~alone[at]]
        return cls(slots, np.concatenate(levels) if levels else np.zeros(0, bool))

    def place(self, keys: np.ndarray) -> np.ndarray:
        places = np.full(len(keys), -1, np.int64)
        open_, start = np.arange(len(keys)), 0
        for level, size in enumerate(self.slots):
            at = start + _slots(keys[open_], level, size)
            hit = self.bits[at]
            places[open_[hit]] = self.ranks[at[hit]]
            open_, start = open_[~hit], start + size
        return places


def line_key(line: bytes) -> bytes:
    """The line without white space at its ends, A-Z in lower case."""
    return line.strip(WHITE).lower()


def _hash(key: bytes) -> int:
    return xxhash.xxh64_intdigest(key, 0)


def _line_hashes(documents: DataFrame, key: str, text: str, min_chars: int) -> DataFrame:
    """``doc, line, print`` for each distinct line key of ``min_chars`` code points or more.

    ``line`` and ``print`` are two independent 64-bit hashes of the key.
    """
    def run(batches):
        for batch in batches:
            docs, keys = [], []
            for i, t in enumerate(utf8(batch.column("text"))):
                found = {line_key(x) for x in (t or b"").split(b"\n") if len(x) >= min_chars}
                found = [k for k in found if len(k) >= 4 * min_chars or len(k.decode("utf-8", "replace")) >= min_chars]
                docs.append(np.full(len(found), i))
                keys += found
            hashes = [np.fromiter(map(f, keys), np.uint64, len(keys)).view(np.int64)
                      for f in (_hash, lambda k: xxhash.xxh64_intdigest(k, 1))]
            where = pa.array(np.concatenate([np.zeros(0, np.int64), *docs]))
            yield pa.RecordBatch.from_arrays([batch.column("doc").take(where), *map(pa.array, hashes)],
                                             ["doc", "line", "print"])

    return (documents.select(column(key).cast("long").alias("doc"), column(text).alias("text"))
            .mapInArrow(run, "doc long, line long, print long"))


def _build_shard(rows: pd.DataFrame) -> pd.DataFrame:
    """Index of one shard: arrays of fingerprint, count and keeper in the order of the places."""
    rows = rows.drop_duplicates("line")
    keys = rows["line"].to_numpy(np.int64).view(np.uint64)
    index = PerfectHash.build(keys)
    order = np.argsort(index.place(keys))
    part = {name: rows[name].to_numpy(np.int64)[order].tobytes() for name in ("print", "n", "keeper")}
    return pd.DataFrame({"shard": [rows["shard"].iloc[0]], "slots": [np.array(index.slots, np.int64).tobytes()],
                         "bits": [np.packbits(index.bits).tobytes()], "prints": [part["print"]],
                         "counts": [part["n"]], "keepers": [part["keeper"]]})


def _probe(batches):
    """Look up the lines that follow each shard's index; return those to drop."""
    index = arrays = None
    for batch in batches:
        is_index = np.flatnonzero(batch.column("slots").is_valid().to_numpy(zero_copy_only=False))
        doc, line, prints = (batch.column(c).fill_null(0).to_numpy() for c in ("doc", "line", "print"))
        bounds = [*is_index, batch.num_rows]
        dropped = []
        for start, end in zip([-1, *is_index], bounds):
            if start >= 0:
                row = {c: batch.column(c)[int(start)].as_py()
                       for c in ("slots", "bits", "prints", "keepers")}
                slots = np.frombuffer(row["slots"], np.int64).tolist()
                bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=sum(slots))
                index = PerfectHash(slots, bits.astype(bool))
                arrays = [np.frombuffer(row[c], np.int64) for c in ("prints", "keepers")]
            part = slice(start + 1, end)
            if index is None or start + 1 >= end:
                continue
            place = index.place(line[part].view(np.uint64))
            drop = ((place >= 0) & (arrays[0][place] == prints[part])
                    & (arrays[1][place] != doc[part]))
            dropped.append(np.flatnonzero(drop) + start + 1)
        if dropped and len(rows := np.concatenate(dropped)):
            yield pa.RecordBatch.from_arrays([pa.array(doc[rows]), pa.array(line[rows])], ["doc", "line"])


def shared_lines(documents: DataFrame, key: str = "doc_id", text: str = "text",
                 min_chars: int = 20, min_documents: int = 3) -> DataFrame:
    """Return ``doc, line`` (a line's hash) for every line that its document loses.

    The keys held by ``min_documents`` or more are indexed in shards of about
    ``SHARD_KEYS``: a minimal perfect hash over arrays of fingerprints, counts
    and the largest document id.  The documents' line hashes go to the shards
    and probe these arrays in streams, so no task holds more than one shard; a
    shard is copied to one task for every ``TASK_LINES`` lines that look it up.
    """
    lines = stored(_line_hashes(documents.where(column(key).isNotNull()), key, text, min_chars),
                   "line-hashes")
    shared = stored(lines.groupBy("line", "print")
                    .agg(F.count(F.lit(1)).alias("n"), F.max("doc").alias("keeper"))
                    .where(F.col("n") >= min_documents), "shared-lines")
    n_shards = shared.count() // SHARD_KEYS + 1
    shard = F.pmod(F.shiftrightunsigned("line", 20), F.lit(n_shards)).cast("int")
    held = shared.select(shard.alias("shard")).distinct()
    copies = F.floor(F.count(F.lit(1)) / TASK_LINES).cast("int") + 1
    # One row for each shard; every copy of a shard is a task of its own.
    tasks = stored(lines.groupBy(shard.alias("shard")).agg(copies.alias("copies")).join(held, "shard", "left_semi")
                   .withColumn("end", F.sum("copies").over(Window.orderBy("shard"))), "line-tasks")
    n_tasks = tasks.agg(F.coalesce(F.max("end"), F.lit(1))).first()[0]
    index = (shared.withColumn("shard", shard).groupBy("shard")
             .applyInPandas(_build_shard, f"shard int, {INDEX}").join(tasks, "shard")
             .withColumn("task", F.explode(F.expr("transform(sequence(end - copies, end - 1), t -> int(t))"))))
    asked = (lines.withColumn("shard", shard).join(tasks, "shard")
             .withColumn("task", (F.col("end") - 1 - F.pmod(F.xxhash64("doc", "line"), "copies")).cast("int")))
    both = asked.select("task", "doc", "line", "print").unionByName(
        index.drop("shard", "copies", "end"), allowMissingColumns=True)
    return (both.repartitionById(n_tasks, "task")
            .sortWithinPartitions(F.col("slots").isNull())
            .mapInArrow(_probe, "doc long, line long"))


def _kept_lines(lines: list[bytes], lost: str | None) -> list[bytes]:
    if not lost:
        return lines
    dropped = {int(x) % (1 << 64) for x in lost.split(",")}
    return [x for x in lines if _hash(line_key(x)) not in dropped]


def drop_shared_lines(documents: DataFrame, key: str = "doc_id", text: str = "text",
                      min_chars: int = 20, min_documents: int = 3) -> DataFrame:
    """``documents`` with shared lines removed from ``text``, plus ``n_lines`` and ``n_dropped``.

    A line's key is the line without white space at its ends, A-Z in lower
    case.  Keys of at least ``min_chars`` code points that at least
    ``min_documents`` documents hold lose all their lines except in the
    document with the largest ``key``; the other lines stay, joined by line
    feeds.  A null or empty text is one empty line and comes back empty.  Rows
    with a null key neither count nor lose lines; rows that repeat a key count
    each, and share what that key keeps.  Existing columns named ``n_lines``
    or ``n_dropped`` are replaced.
    """
    lost = (shared_lines(documents, key, text, min_chars, min_documents)
            .groupBy(F.col("doc").alias("__doc")).agg(F.array_join(F.collect_set("line"), ",").alias("__lost")))
    joined = documents.join(lost, column(key) == F.col("__doc"), "left")

    def compute(texts, losses):
        lines = [(t or b"").split(b"\n") for t in utf8(texts)]
        kept = [_kept_lines(x, lost) for x, lost in zip(lines, losses.to_pylist(), strict=True)]
        return (pa.array([b"\n".join(x) for x in kept], pa.binary()).cast(pa.string()),
                [len(x) for x in lines], [len(x) - len(y) for x, y in zip(lines, kept, strict=True)])

    made = with_computed(joined, [text, "__lost"], compute,
                         f"`{text}` string, n_lines long, n_dropped long", documents.columns)
    return made.select(*map(column, others(documents, ["n_lines", "n_dropped"])), "n_lines", "n_dropped")
