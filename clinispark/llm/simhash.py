"""Near-duplicate documents by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from itertools import combinations, islice

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinispark.llm.components import connected_components
from clinispark.llm.frames import ROW, column, numbered, others, stored, utf8, with_computed

#: Fingerprint bits by segment; a table leaves out one segment and is keyed by the others.
SEGMENTS = (range(0, 22), range(22, 43), range(43, 64))
SEED = 42
BLOCK = 1 << 16


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """SimHash of the lower-cased (A-Z) word shingles of a UTF-8 text, repeats included.

    A bit is 1 if it is set in over half the shingles' 64-bit hashes.  A text of
    fewer words is one shingle; a text without words has fingerprint zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    runs = zip(*(islice(words, i, None) for i in range(shingle))) if len(words) >= shingle else [words]
    shingles = map(b" ".join, runs)
    ones, total = np.zeros(64, np.int64), 0
    while len(hashes := np.fromiter((xxhash.xxh64_intdigest(s, SEED)
                                     for s in islice(shingles, BLOCK)), np.uint64)):
        ones += np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def with_fingerprint(documents: DataFrame, text: str = "text", shingle: int = 3,
                     keep: list[str] | None = None) -> DataFrame:
    """Add ``fingerprint`` (``long``, the 64 bits as a signed number)."""
    def compute(texts):
        prints = np.array([fingerprint(t, shingle) for t in utf8(texts)], np.uint64)
        return (prints.view(np.int64),)

    return with_computed(documents, [text], compute, "fingerprint long", keep)


def probe_masks(distance: int) -> list[tuple[int, int]]:
    """``(table, flips)``: the bits to flip in the key of each table to meet every partner.

    Two fingerprints that differ in at most ``distance`` bits are met in the
    table that leaves out the segment holding most of those bits (the last such
    segment); only the differing bits of the other segments need flipping.
    """
    found = [(table, 0) for table in range(len(SEGMENTS))]
    for table in range(len(SEGMENTS)):
        bits = [(i, bit) for i, segment in enumerate(SEGMENTS) if i != table for bit in segment]
        for n in range(1, distance + 1):
            for flips in combinations(bits, n):
                counts = [sum(i == s for i, _ in flips) for s in range(len(SEGMENTS))]
                least = max(c + (s > table and c > 0) for s, c in enumerate(counts))
                if least <= distance - n:
                    found.append((table, sum(1 << bit for _, bit in flips)))
    return found


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def links(fingerprints: DataFrame, distance: int = 2) -> DataFrame:
    """Pairs ``a, b`` of distinct fingerprints that differ in at most ``distance`` bits.

    ``fingerprints`` holds each ``fingerprint`` once.  Every fingerprint is
    entered in one table per segment, under its other two segments, and looks
    up the small Hamming ball of :func:`probe_masks` around its own keys; a
    match counts after the complete distance is checked.  Keys of 42 bits or
    more keep the tables' buckets small at any number of documents.  Probes and
    tables are many times larger than the file they come from, so they are shuffled.
    """
    kept = [~sum(1 << bit for bit in segment) & (1 << 64) - 1 for segment in SEGMENTS]
    entry = F.explode(F.array(*(
        F.struct(F.lit(t).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("key"))
        for t, m in enumerate(kept))))
    tables = fingerprints.select(F.col("fingerprint").alias("b"), entry.alias("at")).select("b", "at.*")
    # Of two partners the one with a 0 in the lowest flipped bit asks, so each pair is met once.
    masks = F.array(*(F.struct(
        F.lit(t).alias("table"), F.lit(_signed(kept[t])).alias("kept"),
        F.lit(_signed(flips)).alias("flips"), F.lit(_signed(flips & -flips)).alias("lowest"))
        for t, flips in probe_masks(distance)))
    probes = (fingerprints.select(F.col("fingerprint").alias("a"), F.explode(masks).alias("m"))
              .where(F.col("a").bitwiseAND(F.col("m.lowest")) == 0)
              .select("a", "m.table", F.col("a").bitwiseAND(F.col("m.kept"))
                      .bitwiseXOR(F.col("m.flips")).alias("key"), "m.flips"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    once = (F.col("flips") != 0) | (F.col("a") < F.col("b"))
    return probes.join(tables.hint("merge"), ["table", "key"]).where(near & once).select("a", "b")


def near_duplicate_groups(documents: DataFrame, key: str = "doc_id", text: str = "text",
                          shingle: int = 3, distance: int = 2) -> DataFrame:
    """Return ``key, fingerprint, component_id`` for every document.

    Documents link when their fingerprints differ in at most ``distance`` bits;
    ``component_id`` is the smallest key reachable over such links.  Copies
    share one fingerprint and are linked once, not pairwise.  Null and empty
    texts have fingerprint zero and link like any other; repeated rows and rows
    with a null key stay as they are (a group of null keys only has a null
    ``component_id``); an empty table gives an empty result.
    """
    prints = stored(with_fingerprint(documents, text, shingle, [key])
                    .select(key, "fingerprint"), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min(key).alias("least"))
    groups = connected_components(links(distinct.select("fingerprint"), distance))
    # Stored copies take little room as files but not in memory, so these joins shuffle too.
    members = (distinct.join(groups.withColumnRenamed("node", "fingerprint").hint("merge"), "fingerprint", "left")
               .withColumn("component", F.coalesce("component", "fingerprint")))
    names = members.groupBy("component").agg(F.min("least").alias("component_id"))
    return (prints.join(members.join(names.hint("merge"), "component").select("fingerprint", "component_id")
                        .hint("merge"), "fingerprint")
            .select(key, "fingerprint", "component_id"))


def drop_near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text",
                         shingle: int = 3, distance: int = 2) -> DataFrame:
    """Keep the document with the smallest key of each near-duplicate group.

    Exactly one row of each group stays: of rows that repeat the smallest key
    any one, and a row with a null key only if the group has no other.  The
    columns are those of ``documents``.
    """
    rows = numbered(documents, "documents")
    name = F.struct(column(key).isNull().alias("last"), column(key).alias("key"), F.col(ROW).alias("row"))
    groups = near_duplicate_groups(rows.select(name.alias("name"), column(text).alias("text")),
                                   "name", "text", shingle, distance)
    dropped = groups.where("name != component_id").select(F.col("name.row").alias(ROW))
    return rows.join(dropped, ROW, "left_anti").select(*map(column, documents.columns))
