"""Exact, SimHash and vector duplicates against brute-force versions on small made-up rows."""

import hashlib
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ledgerlens.llm.exact_dedup import (
    build_filters, drop_exact_duplicates, exact_duplicates, next_part,
)
from ledgerlens.llm.fuse_filter import FuseFilter
from ledgerlens.llm.simhash_dedup import (
    close_fingerprints, drop_near_duplicates, fingerprint, near_duplicates,
)
from ledgerlens.llm.vector_dedup import near_duplicate_vectors

DOCS = "doc_id long, text string, keep_id string, fingerprint int"  # two names that clash


def docs_of(spark, texts):
    return spark.createDataFrame([(i, text, "x", 1) for i, text in enumerate(texts)], DOCS)


def roots(links):
    """The first node of each node's component, for a symmetric matrix of links."""
    root = np.arange(len(links))
    while True:
        least = np.minimum(root, np.where(links, root, len(links)).min(axis=1))
        if (least == root).all():
            return root
        root = least


@pytest.mark.parametrize("size", [0, 1, 2, 30, 5000])
def test_filter_knows_its_keys_and_few_others(size):
    keys = np.random.default_rng(size).integers(2**40, 2**62, size)
    made = FuseFilter.build(keys)
    assert made.maybe(keys).all()
    assert made.maybe(np.arange(20_000)).mean() < 0.02


def exact_expected(texts):
    same = {}
    for i, text in enumerate(texts):
        same.setdefault((text or "").encode().lower(), []).append(i)
    return {(i, ids[-1], len(ids), i == ids[-1], hashlib.sha256(text).hexdigest())
            for text, ids in same.items() for i in ids}


TEXTS = [None, "", "A b", "a B", "a b", "É", "é", " a b", "word " * 30_000, "WORD " * 30_000, "z"] + [
    f"text {i % 7}" for i in range(40)]


@pytest.mark.parametrize("batches, keys_per_filter", [(1, 1_000_000), (2, 1_000_000), (4, 5)])
def test_exact_duplicates_match_brute_force(spark, batches, keys_per_filter):
    found = exact_duplicates(docs_of(spark, TEXTS), batches, keys_per_filter=keys_per_filter).collect()
    assert {tuple(row) for row in found} == exact_expected(TEXTS) and len(found) == len(TEXTS)


def test_texts_under_one_digest_are_told_apart(spark):
    found = exact_duplicates(docs_of(spark, TEXTS), digest=lambda text: F.length(text).cast("string"))
    assert {tuple(row)[:4] for row in found.collect()} == {row[:4] for row in exact_expected(TEXTS)}


def test_dropping_copies_keeps_columns_and_one_of_repeated_rows(spark):
    docs = docs_of(spark, ["a", "A", "b"])
    left = drop_exact_duplicates(docs.unionAll(docs))
    assert left.columns == docs.columns
    assert sorted(row.doc_id for row in left.collect()) == [1, 2]


def test_dropping_copies_tells_documents_of_one_id_apart(spark):
    rows = [(5, "only here"), (5, "copied"), (9, "Copied"), (None, "no id"), (None, "NO id"), (None, "copied")]
    left = drop_exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((row.doc_id or 0, row.text.lower()) for row in left) == [
        (0, "no id"), (5, "only here"), (9, "copied")]


def test_a_batch_adds_only_what_changed_to_the_snapshot(spark):
    groups = "digest string, keep_id long, group_size long"
    first = spark.createDataFrame([("a", 1, 1), ("b", 7, 2), ("c", None, 1)], groups)
    incoming = spark.createDataFrame([("b", 3, 1), ("c", 4, 1), ("d", 5, 2)], groups)
    added = next_part(first, build_filters(first, 2), incoming, 2).collect()
    assert sorted(map(tuple, added)) == [("b", 7, 3, False), ("c", 4, 2, False), ("d", 5, 2, True)]


def slow_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64)
               if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", " \t", "one two", "One TWO"]
    for _ in range(12):
        base = rng.choices(words, k=400)
        for _ in range(6):
            copy = base.copy()
            copy[rng.randrange(400)] = "new"
            texts.append("  ".join(copy))
    prints = np.array([slow_fingerprint(text) for text in texts], np.uint64)
    assert [fingerprint(text or "") for text in texts] == prints.tolist()
    expected = roots(np.bitwise_count(prints[:, None] ^ prints) <= 4)
    assert len(set(expected)) < len(texts) - 20
    found = near_duplicates(docs_of(spark, texts)).collect()
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in found} == {
        (i, f"{p:016x}", c) for i, (p, c) in enumerate(zip(prints.tolist(), expected.tolist()))}


@pytest.mark.parametrize("block_rows", [8, 4096])
def test_large_buckets_lose_no_link(spark, block_rows):
    rng = np.random.default_rng(3)
    prints = np.unique(rng.integers(0, 2**63, 3) ^ (1 << rng.integers(0, 63, (200, 3))).sum(0))
    flips = np.bitwise_xor.reduce(1 << rng.integers(0, 63, (3, 200)), axis=0)
    prints = np.unique(np.concatenate([prints, prints[0] ^ flips]))
    rows = spark.createDataFrame([(int(p),) for p in prints], "fingerprint long")
    edges = close_fingerprints(rows, block_rows=block_rows).collect()
    at = {int(p): i for i, p in enumerate(prints)}
    links = np.eye(len(prints), dtype=bool)
    for a, b in edges:
        links[at[a], at[b]] = links[at[b], at[a]] = True
    close = np.bitwise_count((prints[:, None] ^ prints).view(np.uint64)) <= 4
    assert (roots(links) == roots(close)).all()


@pytest.mark.parametrize("block_rows", [16, 1024])
def test_vector_links_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(2)
    base = np.repeat(rng.standard_normal((12, 16)), 15, axis=0)
    vectors = np.concatenate([base + 0.08 * rng.standard_normal(base.shape), base[:20]])
    labels = np.arange(len(vectors)) % 2
    rows = [(i, v.tolist(), int(k)) for i, (v, k) in enumerate(zip(vectors, labels))]
    odd = [(900, None, 1), (901, [], 1), (902, [0.0] * 16, 1), (903, [float("nan")] * 16, 1),
           (904, [None] * 16, 1), (905, vectors[0].tolist(), None), (906, [1.0, 2.0], 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    found = {row.vec_id: row for row in near_duplicate_vectors(table, block_rows=block_rows).collect()}
    lengths = np.linalg.norm(vectors, axis=1)
    links = (vectors @ vectors.T >= 0.98 * np.outer(lengths, lengths)) & (labels[:, None] == labels)
    expected = roots(links)
    assert links.sum() > 2 * len(vectors)
    for i in range(len(vectors)):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (
            links[i].sum() - 1, expected[i], expected[i] == i)
    assert all((found[i].n_links, found[i].component_id) == (0, i) for i, _, _ in odd)


def test_empty_tables(spark):
    none = docs_of(spark, ["x"]).where("false")
    assert exact_duplicates(none).count() == near_duplicates(none).count() == 0
    assert drop_near_duplicates(none).count() == drop_exact_duplicates(none).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert near_duplicate_vectors(vectors).count() == 0
