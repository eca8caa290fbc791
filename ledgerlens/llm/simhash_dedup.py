"""Near-duplicate documents by SimHash fingerprints compared on vertical bit planes.

Fingerprints within the radius agree fully on some combination of bit bands, so documents are
bucketed by each combination and compared within buckets; no pair within the radius is missed. In a
bucket the fingerprints are stored as bit planes: one machine word holds the same bit of 64
documents, and bitwise adders count the differing bits of 64 pairs at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.arrow_text import texts, whole_groups
from ledgerlens.llm.buckets import comparison_tasks
from ledgerlens.llm.components import connected_components
from ledgerlens.session import reliable_checkpoint
from ledgerlens.sources.tables import read_table

HASH_SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BANDS = 6
BLOCK_ROWS = 4096
ALL = np.uint64(2**64 - 1)


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included; 0 without words.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased. A text with
    fewer words than a shingle is one shingle. A bit is set if it is set in over half the hashes.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    width = min(shingle_words, len(words))
    starts = [0, *ends[:len(words) - width].tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED)
                       for a, b in zip(starts, (ends[width - 1:] - 1).tolist())], np.uint64)
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8), bitorder="little").reshape(-1, 64)
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint`` (the 64 bits as a signed long) for every row."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = np.array([fingerprint(t, shingle_words) for t in texts(batch, "text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(made.view(np.int64))],
                                             names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        each, "doc_id long, fingerprint long")


def _over_radius(counters: list[np.ndarray], overflow: np.ndarray, radius: int) -> np.ndarray:
    """Lanes whose bit-sliced count is above the radius."""
    above, equal = overflow.copy(), ~overflow
    for bit in reversed(range(len(counters))):
        if radius >> bit & 1:
            equal &= counters[bit]
        else:
            above |= equal & counters[bit]
            equal &= ~counters[bit]
    return above


def close_lanes(prints: np.ndarray, planes: np.ndarray, rows: np.ndarray, words: np.ndarray,
                radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Compares row ``rows[i]`` with the 64 fingerprints of word ``words[i]``, for every i.

    ``planes`` holds bit p of 64 fingerprints in each word of row p. Two planes at a time enter a
    carry-save adder; every eight planes, the entries whose 64 lanes are all beyond the radius are
    abandoned. Returns the entries left and a mask of the lanes within the radius.
    """
    left = np.arange(len(rows))
    width = max(1, int(radius).bit_length())
    counters = [np.zeros(len(rows), np.uint64) for _ in range(width)]
    overflow = np.zeros(len(rows), np.uint64)
    own = prints[rows]
    for p in range(0, 64, 2):
        a, b = (planes[q, words] ^ (np.uint64(0) - (own >> np.uint64(q) & np.uint64(1)))
                for q in (p, p + 1))
        either = a ^ b
        carry = (a & b) | (either & counters[0])
        counters[0] ^= either
        for counter in counters[1:]:
            carry, counter[:] = carry & counter, counter ^ carry
        overflow |= carry
        if p % 8 == 6:
            alive = np.flatnonzero(_over_radius(counters, overflow, radius) != ALL)
            if len(alive) < len(left):
                left, own, words, overflow = left[alive], own[alive], words[alive], overflow[alive]
                counters = [counter[alive] for counter in counters]
    return left, ~_over_radius(counters, overflow, radius)


def _bucket_links(prints: np.ndarray, starts: np.ndarray, radius: int,
                  entries: int = 1 << 18) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect each group's close fingerprints: row numbers and their group's root.

    ``starts`` marks where each group of rows begins. Groups are padded to whole words, and all
    groups are compared together, ``entries`` row-and-word pairs at a time.
    """
    sizes = np.diff(np.append(starts, len(prints)))
    n_words = -(-sizes // 64)
    first_word = np.concatenate([[0], np.cumsum(n_words)])[:-1]
    group = np.repeat(np.arange(len(starts)), sizes)
    within = np.arange(len(prints)) - starts[group]
    lanes = np.zeros(int(n_words.sum()) * 64, np.uint64)
    lanes[first_word[group] * 64 + within] = prints
    planes = np.stack([np.packbits((lanes >> np.uint64(p) & np.uint64(1)).astype(np.uint8),
                                   bitorder="little").view("<u8") for p in range(64)])
    per_row = n_words[group]
    stops = np.cumsum(per_row)
    links: dict[int, dict[int, int]] = {}
    done = 0
    while done < len(prints):
        base = stops[done - 1] if done else 0
        upto = max(done + 1, int(np.searchsorted(stops, base + entries, "right")))
        rows = np.repeat(np.arange(done, upto), per_row[done:upto])
        offset = np.arange(len(rows)) - np.repeat(stops[done:upto] - per_row[done:upto] - base,
                                                  per_row[done:upto])
        words = first_word[group[rows]] + offset
        left, close = close_lanes(prints, planes, rows, words, radius)
        rows, offset = rows[left], offset[left]
        valid = np.minimum(sizes[group[rows]] - offset * 64, 64)
        close &= ALL >> (64 - valid).astype(np.uint64)
        itself = within[rows] // 64 == offset
        close[itself] &= ~(np.uint64(1) << (within[rows[itself]] % 64).astype(np.uint64))
        for i in np.flatnonzero(close):
            near = links.setdefault(int(group[rows[i]]), {})
            own = int(within[rows[i]])
            near[own] = near.get(own, 0) | int(close[i]) << 64 * int(offset[i])
        done = upto
    pairs = [(starts[g] + node, starts[g] + root)
             for g, near in links.items() for node, root in _roots(near)]
    a = np.array(pairs, np.int64).reshape(-1, 2)
    return a[:, 0], a[:, 1]


def _roots(near: dict[int, int]) -> Iterator[tuple[int, int]]:
    """Each node with its component's first node; ``near`` gives a node's neighbours as bits."""
    unseen = set(near)
    for root in sorted(near):
        if root not in unseen:
            continue
        seen, waiting = 0, 1 << root
        while waiting:
            node = (waiting & -waiting).bit_length() - 1
            seen |= 1 << node
            unseen.discard(node)
            if node != root:
                yield node, root
            waiting = (waiting | near[node]) & ~seen


def _band_masks(radius: int, bands: int) -> list[int]:
    """Masks of the bit bands that two fingerprints within the radius share for at least one mask."""
    edges = [round(64 * i / bands) for i in range(bands + 1)]
    band = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(band, bands - radius)]


def close_fingerprints(prints: DataFrame, radius: int = MAX_DISTANCE, bands: int = BANDS,
                       block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Edges ``a, b`` that connect all distinct fingerprints within the radius of each other.

    ``prints`` has one row per distinct ``fingerprint``. More ``bands`` make more but smaller
    buckets: choose them so that buckets stay near ``block_rows`` rows at the table's size.
    """
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in _band_masks(radius, bands)]
    keyed = prints.select("fingerprint", F.posexplode(F.array(*[
        F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask in signed])).alias("mask", "bucket"))
    tasks = comparison_tasks(keyed, ["mask", "bucket"], "fingerprint", block_rows)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = ["mask", "bucket", "low", "high"]
        for table in whole_groups(batches, keys):
            values = np.stack([table[key].to_numpy().astype(np.int64) for key in keys])
            starts = np.flatnonzero(np.append(True, (np.diff(values) != 0).any(axis=0)))
            own = table["fingerprint"].to_numpy()
            a, b = _bucket_links(own.view(np.uint64), starts, radius)
            yield pa.RecordBatch.from_arrays([pa.array(own[a]), pa.array(own[b])], names=["a", "b"])

    return tasks.select("mask", "bucket", "low", "high", "fingerprint").mapInArrow(
        compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_distance`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` reachable over links, the document itself included.
    ``fingerprint`` is 16 lower-case hex digits. Null and empty texts have fingerprint zero and link
    like any other. Columns besides ``doc_id`` and ``text`` are ignored; repeated rows each get a
    row; rows without an id take part and get the component's id. An empty table gives no rows.
    """
    rows = reliable_checkpoint(fingerprints(docs, shingle_words))
    distinct = reliable_checkpoint(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    linked = connected_components(close_fingerprints(distinct, max_distance))
    classes = distinct.join(linked, distinct["fingerprint"] == linked["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    least = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    named = classes.join(least, "component").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: that with the smallest id.

    Rows that repeat the kept id stay with it, as do rows without an id in a group without any.
    """
    firsts = near_duplicates(docs).where("component_id <=> doc_id").select(
        F.col("doc_id").alias("_id")).distinct()
    return docs.join(firsts, docs["doc_id"].eqNullSafe(F.col("_id")), "left_semi")


def simhash_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return near_duplicates(read_table(spark, tables_dir, "documents"))
