"""Aligning the tokens of two tokenizers, and counting which tokens of one meet which of the other.

Both tokenizers cut the same bytes, so their tokens are compared by where they end. A galloping
search finds every end of the list with fewer tokens in the other list: common ends cut both lists
into groups, and the difference between the ranks of two neighbouring ends tells which tokens of the
other list overlap the token between them.

Documents are worked through in blocks of bounded size. No token reaches over a single space between
two words, so a block aligns each different stretch between such spaces once and adds the stretches
up for its documents. It states its links as numbers of its own list of id pairs, so the corpus-wide
counts travel to it once per pair and not once per link.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.token_units import stretches, token_units
from ledgerlens.session import run_folder
from ledgerlens.sources.tables import read_table

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
BLOCK_TOKENS = 1_000_000
MOST_STRETCHES = 400_000
STRIP = 128
DOCUMENT = pa.struct([("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()),
                      ("n_groups", pa.int64()), ("n_links", pa.int64()),
                      ("groups_sha256", pa.string())])
BLOCK = ("block long, documents array<struct<doc_id long, n_a long, n_b long, n_groups long, "
         "n_links long, groups_sha256 string>>, pairs array<long>, holders array<long>, links binary")
ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, "
           "count_sum long, groups_sha256 string")


def gallop(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """How many entries of ``long`` lie below each entry of ``short``; both rise to the same last one.

    The search for an entry starts where that for the entry before it ended, goes ahead in doubling
    steps until it has passed the entry, and halves the last step. ``short`` is cut into strips that
    advance side by side; only their first entries are searched for in the whole of ``long``.
    """
    if not len(short):
        return np.zeros(0, np.int64)
    strips = np.append(short, np.repeat(short[-1], -len(short) % STRIP)).reshape(-1, STRIP)
    ranks = np.empty(strips.shape, np.int64)
    low = np.searchsorted(long, strips[:, 0])
    for place in range(STRIP):
        wanted, high, step = strips[:, place], low, 1
        while (behind := long[high] < wanted).any():
            low = np.where(behind, high + 1, low)
            high = np.where(behind, np.minimum(high + step, len(long) - 1), high)
            step *= 2
        while (low < high).any():
            middle = (low + high) // 2
            behind = long[middle] < wanted
            low, high = np.where(behind, middle + 1, low), np.where(behind, high, middle)
        ranks[:, place] = low
    return ranks.ravel()[:len(short)]


def align(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Links and groups of two token lists over the same bytes.

    Returns the links as token numbers of a and of b, and the numbers of tokens of a and of b up to
    the end of each group.
    """
    if len(a_ends) > len(b_ends):
        b_link, a_link, b_groups, a_groups = align(b_ends, a_ends)
        return a_link, b_link, a_groups, b_groups
    ranks = gallop(a_ends, b_ends)
    common = b_ends[ranks] == a_ends if len(ranks) else np.zeros(0, bool)
    first = np.append(0, (ranks + common)[:-1])[:len(ranks)]
    overlaps = ranks - first + 1
    a_link = np.repeat(np.arange(len(a_ends)), overlaps)
    b_link = np.arange(len(a_link)) + np.repeat(first - np.cumsum(overlaps) + overlaps, overlaps)
    return a_link, b_link, np.flatnonzero(common) + 1, ranks[common] + 1


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The sum of ``values`` over each stretch between two ``ends``."""
    totals = np.append(0, np.cumsum(values))
    return np.diff(totals[np.append(0, ends)])


@cache
def _decimals(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The digits of each number below ``n``, padded with zero bytes, and how many there are."""
    numbers = np.arange(n).astype("S")
    return numbers.view(np.uint8).reshape(n, -1), np.char.str_len(numbers)


def _group_texts(a: np.ndarray, b: np.ndarray, a_groups: np.ndarray, b_groups: np.ndarray,
                 ends: np.ndarray, n_ids: int) -> list[bytes]:
    """The groups of each stretch, written as ``a1,a2|b1;a3|b2,b3;``.

    ``ends`` are the numbers of tokens of both lists up to the end of each stretch; all ids are below
    ``n_ids``.
    """
    a_at = np.arange(len(a)) + np.repeat(np.append(0, b_groups)[:-1], np.diff(a_groups, prepend=0))
    b_at = np.arange(len(b)) + np.repeat(a_groups, np.diff(b_groups, prepend=0))
    ids, marks = np.zeros(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
    ids[a_at], ids[b_at] = a, b
    marks[a_at[a_groups - 1]], marks[b_at[b_groups - 1]] = ord("|"), ord(";")
    digits, widths = _decimals(n_ids)
    spelled = np.column_stack([digits[ids], marks])
    lengths = np.append(0, np.cumsum(widths[ids] + 1))[np.append(0, ends)].tolist()
    written = spelled[spelled > 0].tobytes()
    return [written[low:high] for low, high in zip(lengths, lengths[1:])]


def _block(number: int, doc_ids: list[int], held: list[np.ndarray],
           found: list[tuple[bytes, bytes] | None], a_lengths: np.ndarray,
           b_lengths: np.ndarray) -> pa.RecordBatch:
    """Aligns the stretches of a block, each once, and adds them up for its documents.

    ``held`` has the numbers of each document's stretches, ``found`` the ids of each stretch.
    """
    sizes, places = np.array([len(part) for part in held]), np.concatenate(held)
    unspelled = np.array([ids is None for ids in found], bool)
    spelled = _sums(unspelled[places], np.cumsum(sizes)) == 0
    places, sizes = places[np.repeat(spelled, sizes)], sizes * spelled
    doc_ends = np.cumsum(sizes)

    a_parts, b_parts = ([ids[side] if ids else b"" for ids in found] for side in (0, 1))
    a, b = (np.frombuffer(b"".join(parts), "<u4").astype(np.int64) for parts in (a_parts, b_parts))
    a_ends, b_ends = (np.cumsum(np.fromiter(map(len, parts), np.int64) // 4)
                      for parts in (a_parts, b_parts))
    a_link, b_link, a_groups, b_groups = align(np.cumsum(a_lengths[a]), np.cumsum(b_lengths[b]))
    link_ends, group_ends = np.searchsorted(a_link, a_ends), np.searchsorted(a_groups, a_ends, "right")
    pairs, link = np.unique(a[a_link] << 32 | b[b_link], return_inverse=True)
    overlaps = np.diff(link_ends, prepend=0)[places]
    at = np.arange(overlaps.sum()) + np.repeat(link_ends[places] - np.cumsum(overlaps), overlaps)
    documents = np.repeat(np.repeat(np.arange(len(doc_ids)), sizes), overlaps)
    links = np.sort(documents * len(pairs) + link[at])
    first = np.diff(links, prepend=-1) > 0
    links %= max(1, len(pairs))
    holders = np.bincount(links[first], minlength=len(pairs))

    texts = _group_texts(a, b, a_groups, b_groups, a_ends + b_ends, max(len(a_lengths), len(b_lengths)))
    written = [b"".join(map(texts.__getitem__, part.tolist()))[:-1]
               for part in np.split(places, doc_ends[:-1])]
    columns = [pa.array(_sums(np.diff(ends, prepend=0)[places], doc_ends))
               for ends in (a_ends, b_ends, group_ends, link_ends)]
    digests = [hashlib.sha256(groups).hexdigest() if groups else "" for groups in written]
    documents = pa.StructArray.from_arrays(
        [pa.array(doc_ids, pa.int64()), *columns, pa.array(digests, pa.string())],
        fields=list(DOCUMENT))
    as_list = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
    return pa.RecordBatch.from_arrays(
        [pa.array([number]), as_list(documents), as_list(pa.array(pairs)), as_list(pa.array(holders)),
         pa.array([zlib.compress(links.astype("<u4").tobytes(), 1)], pa.binary())],
        names=["block", "documents", "pairs", "holders", "links"])


def align_documents(docs: DataFrame, folder: str, byte_file: str | None = None,
                    piece_file: str | None = None, block_tokens: int = BLOCK_TOKENS,
                    most_stretches: int = MOST_STRETCHES) -> DataFrame:
    """One row per row of ``docs`` (``doc_id, text``), with its alignment and how common its links are.

    A link is a pair of overlapping tokens, one of each tokenizer; the count of its id pair is the
    number of documents that hold the pair linked. ``n_best`` counts the links whose pair no other
    pair with the same id of the first tokenizer exceeds, ``count_sum`` adds up all links' counts, and
    ``groups_sha256`` is the digest of the groups of ids between common token ends.

    Null and empty texts have no tokens, nor have texts that the second tokenizer normalises into
    other bytes; their numbers are 0 and their digest is empty. Repeated rows are aligned and counted
    each time; further columns are ignored. An empty table gives no rows.

    A block ends once its texts have ``block_tokens`` bytes, as a token takes at least one.

    The vocabularies default to those in ``$TOKENIZER_DIR``. ``folder`` is a new folder that all
    executors reach; the aligned blocks are written there, so texts are tokenised once.
    """
    byte_file = byte_file or os.path.join(os.environ["TOKENIZER_DIR"], BYTE_VOCABULARY)
    piece_file = piece_file or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_VOCABULARY)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units = token_units(byte_file, piece_file, most_stretches)
        number, size, doc_ids, held = TaskContext.get().partitionId() << 32, 0, [], []
        numbers = defaultdict(count().__next__)  # of the block's stretches, in order of appearance
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                text = text.as_py() or ""
                doc_ids.append(doc_id)
                held.append(np.fromiter(map(numbers.__getitem__, stretches(text)), np.int64))
                size += len(text.encode())
                if size >= block_tokens:
                    yield _block(number, doc_ids, held, units.of_stretches(list(numbers)),
                                 units.a_lengths, units.b_lengths)
                    number, size, doc_ids, held = number + 1, 0, [], []
                    numbers = defaultdict(count().__next__)
        if doc_ids:
            yield _block(number, doc_ids, held, units.of_stretches(list(numbers)),
                         units.a_lengths, units.b_lengths)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                documents = batch.column("documents")[row].values
                counts = batch.column("counts")[row].values
                links = np.frombuffer(zlib.decompress(batch.column("links")[row].as_py()), "<u4")
                columns = dict(zip(DOCUMENT.names, documents.flatten()))
                ends = np.cumsum(columns["n_links"].to_numpy())
                for name, kind in (("best", "n_best"), ("documents", "count_sum")):
                    known = np.zeros(0, np.int64) if counts is None else counts.field(name).to_numpy()
                    columns[kind] = pa.array(_sums(known[links], ends))
                names = [field.split()[0] for field in ALIGNED.split(", ")]
                yield pa.RecordBatch.from_arrays([columns[name] for name in names], names=names)

    spark = docs.sparkSession
    docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        blocks, BLOCK).write.parquet(folder)
    made = spark.read.parquet(folder)
    held = made.select("block", F.inline(F.arrays_zip("pairs", "holders")))
    totals = held.groupBy("pairs").agg(F.sum("holders").alias("documents")).withColumn(
        "a", F.shiftright("pairs", 32))
    most = totals.groupBy("a").agg(F.max("documents").alias("most"))
    known = totals.join(most, "a").select(
        "pairs", "documents", (F.col("documents") == F.col("most")).cast("long").alias("best"))
    counts = held.join(known, "pairs").groupBy("block").agg(
        F.array_sort(F.collect_list(F.struct("pairs", "documents", "best"))).alias("counts"))
    return (made.select("block", "documents", "links").join(counts, "block", "left")
            .mapInArrow(score, ALIGNED))


def token_alignment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aligns a byte-level and a word-piece tokenizer on every document."""
    return align_documents(read_table(spark, tables_dir, "documents"), run_folder(spark, "alignment"))
