import re
from itertools import combinations

import xxhash
from pyspark.sql import functions as F

from clinispark.llm import simhash
from clinispark.llm.components import connected_components
from tests.llm.rows import documents, empty, frame


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, distance):
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a, b in combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= distance and group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    return group


def test_groups_against_plain_python(spark):
    for distance in (2, 3):
        rows = simhash.near_duplicate_groups(frame(spark), distance=distance).collect()
        prints = {i: plain_fingerprint(t) for i, t, *_ in documents()}
        assert {r.doc_id: r.fingerprint % (1 << 64) for r in rows} == prints
        assert {r.doc_id: r.component_id for r in rows} == plain_groups(prints, distance)


def test_links_find_every_pair_within_distance(spark):
    base = 0x123456789ABCDEF0
    prints = {base} | {base ^ 1 << a ^ 1 << b for a in range(0, 64, 3) for b in range(0, 64, 5)}
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    got = simhash.links(spark.createDataFrame(signed, "fingerprint long"), 2).collect()
    pairs = [frozenset((r.a % (1 << 64), r.b % (1 << 64))) for r in got]
    assert len(pairs) == len(set(pairs))
    assert set(pairs) == {frozenset(p) for p in combinations(prints, 2)
                          if (p[0] ^ p[1]).bit_count() <= 2}


def test_fingerprints_stored_in_a_small_file_are_not_broadcast(spark, scratch):
    spark.range(2000).select(F.xxhash64("id").alias("fingerprint")).write.parquet(scratch + "/prints")
    pairs = simhash.links(spark.read.parquet(scratch + "/prints"), 2)
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_groups_of_documents_are_not_broadcast(spark):
    groups = simhash.near_duplicate_groups(frame(spark))
    assert "Broadcast" not in groups._jdf.queryExecution().executedPlan().toString()


def test_one_document_of_each_group_stays(spark):
    kept = simhash.drop_near_duplicates(frame(spark))
    groups = {r.component_id for r in simhash.near_duplicate_groups(frame(spark)).collect()}
    assert kept.columns == frame(spark).columns
    assert {r.doc_id for r in kept.collect()} == groups


def test_one_row_stays_of_repeated_and_null_keys(spark):
    texts = [(1, "one text of some words"), (1, "one text of some words"), (None, "one text of some words"),
             (None, "another thing is said here"), (None, "another thing is said here"), (None, "alone and without a key")]
    kept = simhash.drop_near_duplicates(frame(spark, [(*t, *[None] * 5) for t in texts]))
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == [
        ("alone and without a key", None), ("another thing is said here", None), ("one text of some words", 1)]
    assert simhash.drop_near_duplicates(empty(spark)).collect() == []


def test_long_chains_and_empty_tables(spark):
    chain = [(i, i + 1) for i in range(100)] + [(200, 300), (300, 250), (7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(101)} | {200: 200, 250: 200, 300: 200}
    assert simhash.near_duplicate_groups(empty(spark)).collect() == []
    null_key = [(None, "same text here", *[None] * 5), (5, "same text here", *[None] * 5)]
    assert {r.component_id for r in simhash.near_duplicate_groups(frame(spark, null_key)).collect()} == {5}
