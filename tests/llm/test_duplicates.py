from collections import Counter, defaultdict

import numpy as np
import xxhash
from pyspark.sql import functions as F

from shipstats.llm import line_dedup, perfect_hash, simhash
from shipstats.llm.components import connected_components
from tests.llm.rows import SHARED, STORY, TEXTS, documents


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, max_bits):
    """Smallest id reachable from each row over links of at most ``max_bits`` bits."""
    parent = list(range(len(prints)))

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for a in range(len(prints)):
        for b in range(a):
            if (prints[a][1] ^ prints[b][1]).bit_count() <= max_bits:
                parent[root(a)] = root(b)
    ids = defaultdict(list)
    for k, (doc_id, _) in enumerate(prints):
        if doc_id is not None:
            ids[root(k)].append(doc_id)
    return [min(ids[root(k)], default=None) for k in range(len(prints))]


def test_groups_match_all_pairs(spark):
    rows = simhash.near_duplicate_groups(documents(spark)).collect()
    prints = [(i, plain_fingerprint(t)) for i, t in TEXTS]
    expected = Counter((i, p, g) for (i, p), g in zip(prints, plain_groups(prints, 4), strict=True))
    assert Counter((r.doc_id, r.fp % 2**64, r.component_id) for r in rows) == expected
    assert {r.component_id for r in rows if r.doc_id in (7, 8, 9)} == {7}


def test_links_find_every_close_pair_with_and_without_crowds(spark):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**64, 12, dtype=np.uint64)
    values = {0, 2**64 - 1}
    for centre in centres.tolist():
        values.add(centre)
        for _ in range(12):
            near = centre
            for bit in rng.integers(0, 64, rng.integers(1, 5)).tolist():
                near ^= 1 << bit
            values.add(near)
    prints = sorted((v, v) for v in values)
    frame = spark.createDataFrame([(v - 2**64 if v >> 63 else v,) for v, _ in prints], "fp long")
    for max_bits, crowd in ((4, 1000), (4, 2), (3, 2), (1, 1000)):
        groups = plain_groups(prints, max_bits)
        roots = {r.node: r.root for r in connected_components(simhash.links(frame, max_bits, crowd)).collect()}
        found = defaultdict(set)
        for v, _ in prints:
            signed = v - 2**64 if v >> 63 else v
            found[roots.get(signed, signed)].add(v)
        expected = defaultdict(set)
        for (v, _), g in zip(prints, groups, strict=True):
            expected[g].add(v)
        assert sorted(map(sorted, found.values())) == sorted(map(sorted, expected.values())), (max_bits, crowd)


def test_components_of_a_long_path_and_a_loop(spark):
    edges = spark.createDataFrame([(k + 1, k) for k in range(40)] + [(100, 101), (101, 102), (102, 100), (7, 7), (None, 3)], "a long, b long")
    roots = {r.node: r.root for r in connected_components(edges).collect()}
    assert roots == {k: 0 for k in range(1, 41)} | {101: 100, 102: 100}


def test_no_documents(spark):
    empty = documents(spark, [])
    assert simhash.near_duplicate_groups(empty).count() == 0
    assert line_dedup.drop_shared_lines(empty).count() == 0


def plain_kept(texts, min_docs=3):
    def key(line):
        return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(" \t\n\v\f\r"))

    holders = defaultdict(set)
    for doc_id, text in texts:
        for line in (text or "").split("\n"):
            if doc_id is not None:
                holders[key(line)].add(doc_id)
    shared = {k: max(v) for k, v in holders.items() if len(k) >= 20 and len(v) >= min_docs}
    return ["\n".join(line for line in (text or "").split("\n") if shared.get(key(line), doc_id) == doc_id) for doc_id, text in texts]


def test_shared_lines_stay_in_one_document(spark):
    texts = [*TEXTS, (None, SHARED), (20, "é" * 19), (21, "é" * 19), (22, "é" * 19), (23, "é" * 20), (24, "é" * 20), (25, "é" * 20)]
    rows = line_dedup.drop_shared_lines(documents(spark, texts)).collect()
    assert Counter((r.doc_id, r.text) for r in rows) == Counter(zip([i for i, _ in texts], plain_kept(texts), strict=True))
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.source) for r in rows if r.doc_id in (1, 3, 4)} == {
        1: (4, 1, "made-up"), 3: (3, 0, "made-up"), 4: (1, 0, "made-up")}


def test_line_hashes_that_collide_are_told_apart():
    """Two made-up lines with one 64-bit hash and different fingerprints."""
    import pyarrow as pa

    def table(**columns):
        types = {"doc_id": pa.int64(), "row": pa.int64(), "line": pa.int32(), "hash": pa.int64(), "print": pa.int32(), "docs": pa.int64(), "keeper": pa.int64()}
        return pa.table({k: pa.array(v, types[k]) for k, v in columns.items()})

    shard = line_dedup._build_shard((pa.scalar(0),), table(hash=[5, 5, 9], print=[1, 2, 3], docs=[3, 3, 3], keeper=[10, 20, 30]))
    probes = table(doc_id=[10, 11, 20, 21, None, 30, 30], row=[0] * 7, line=list(range(7)), hash=[5, 5, 5, 5, 5, 9, 77], print=[1, 1, 2, 2, 1, 4, 3])
    assert line_dedup._probe_shard(probes, shard)["line"].to_pylist() == [1, 3, 4]


def test_perfect_hash_numbers_every_key_once():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**64, 5000, dtype=np.uint64))
    levels = perfect_hash.build(keys)
    assert sorted(perfect_hash.lookup(levels, keys).tolist()) == list(range(len(keys)))
    assert perfect_hash.build(keys[:0]) == []
    assert sum(map(len, levels)) * 8 < 5 * len(keys)


def test_lookup_values_are_never_broadcast(spark):
    """Each fingerprint has 69 of them, so a table that looks small would fill the driver's memory."""
    prints = spark.range(3000).select(F.xxhash64("id").alias("fp"))
    for crowd in (simhash.CROWD, 0):
        plan = simhash.links(prints, crowd=crowd)._jdf.queryExecution().executedPlan().toString()
        inner = [line for line in plan.splitlines() if "Join" in line and "Inner" in line]
        assert inner and all("SortMergeJoin" in line for line in inner)


def test_long_text_fingerprint():
    assert simhash.fingerprint(STORY * 30) == plain_fingerprint(STORY * 30)
