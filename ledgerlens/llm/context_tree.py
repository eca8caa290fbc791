"""Language-model scores of documents by context-tree weighting.

Each byte is coded as eight binary decisions. For every decision there is a tree of contexts, the
last zero to five bytes, and each context holds a Krichevsky-Trofimov estimate from the training
documents. Going from the longest context to none, an estimate is mixed with that of the longer
contexts in proportion to how well each has described the training text (Willems, Shtarkov and
Tjalkens, 1995).

Only the distinct runs of six bytes are shuffled, and the trees below each pair of nearest bytes are
weighted independently. The result is one table of log probabilities per run of bytes. While it fits a
worker's memory it scores whole texts where they lie; beyond that, groups of documents are joined with
the entries that they need.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.arrow_text import each_group, texts
from ledgerlens.llm.byte_stream import DEPTH, KeyTable, streams
from ledgerlens.session import reliable_checkpoint, run_folder
from ledgerlens.sources.tables import read_table

CONTEXTS, WORDS = 0, 1
SMOOTHING = 0.1
MOST_HELD = 8_000_000  # entries of a table that a worker holds in memory
GROUP_BYTES = 4_000_000
SCORES = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
          "base_score double, score double")
RUNS_PER_GROUP = 50_000
BITS = np.arange(8)
NODES = 256  # decisions within a byte, numbered by the bits before them with a leading one


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, after moving the argument up by eight."""
    shifted = x + 8
    series = (shifted - 0.5) * np.log(shifted) - shifted + 0.5 * np.log(2 * np.pi) + (
        1 / (12 * shifted) - 1 / (360 * shifted**3))
    return series - np.log(np.multiply.reduce([x + i for i in range(8)]))


def kt_code(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability of any sequence with these counts under the estimator."""
    return (log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - np.log(np.pi)
            - log_gamma(zeros + ones + 1.0))


def _mixed(own: np.ndarray, longer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log probability of the equal mixture, and the share that its first part has earned."""
    total = np.logaddexp(own, longer) - np.log(2)
    return total, np.exp(own - np.log(2) - total)


def weigh_subtree(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights the trees below pairs of nearest bytes, from the longest context up to the pairs.

    ``keys`` are ascending runs of bytes, all those of each pair. Returns, for each run and bit, the
    probability of the run's bit (not a number where training never reached the decision), and per
    pair and decision: zeros, ones and the log probability of the weighted tree.
    """
    below: list[tuple[np.ndarray, ...]] = [()] * 8
    chance = np.full((len(keys), 8), np.nan)
    pairs = np.unique(keys >> 8 * (DEPTH - 1))
    top = np.zeros((len(pairs), 3, NODES))
    for depth in range(DEPTH, 1, -1):
        runs = keys >> 8 * (DEPTH - depth + 1) << 8 | keys & 255
        runs, row = np.unique(runs, return_inverse=True)
        count = np.bincount(row, counts, len(runs))
        for k in BITS:
            names = runs >> 8 - k  # the context and the bits decided so far
            first = np.flatnonzero(np.append(True, np.diff(names) != 0))
            node = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(runs))))
            bit = runs >> 7 - k & 1
            both = np.add.reduceat(count, first)
            ones = np.add.reduceat(count * bit, first)
            own, names = kt_code(both - ones, ones), names[first]
            weight = np.ones(len(first))
            total = own
            if depth < DEPTH:
                under, code = below[k]
                parent = np.searchsorted(names, under >> 8 + k << k | under & (1 << k) - 1)
                total, weight = _mixed(own, np.bincount(parent, code, len(first)))
            below[k] = names, total
            here = node[row]
            estimate = (ones[here] + 0.5) / (both[here] + 1)
            estimate = np.where(bit[row] == 1, estimate, 1 - estimate)
            share = np.where(np.isnan(chance[:, k]), 1.0, weight[here])
            mixed = share * estimate + (1 - share) * np.nan_to_num(chance[:, k])
            chance[:, k] = np.where(both[here] > 0, mixed, np.nan)
            if depth == 2:
                at = 1 << k | names & (1 << k) - 1
                pair = np.searchsorted(pairs, names >> k)
                top[pair, :, at] = np.column_stack([both - ones, ones, total])
    return chance, top


def _weigh_pairs(counted: DataFrame, groups: int) -> DataFrame:
    """A row per run of bytes with its eight chances, and one per pair of bytes with its totals.

    Pairs are dealt to ``groups`` by a hash, as most pairs are too small to be worth a call.
    """
    def weigh(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("key")
        keys = group["key"].to_numpy()
        chance, top = weigh_subtree(keys, group["count"].to_numpy().astype(float))
        pairs = np.unique(keys >> 8 * (DEPTH - 1))
        return pd.DataFrame({"key": np.concatenate([keys, -1 - pairs]),
                             "values": [*map(bytes, chance), *map(bytes, top)]})

    pair = F.shiftright("key", 8 * (DEPTH - 1))
    return counted.groupBy(F.pmod(F.xxhash64(pair), F.lit(groups)).alias("group")).applyInPandas(
        weigh, "key long, values binary")


def _top_levels(pairs: DataFrame) -> tuple[np.ndarray, ...]:
    """Estimates and shares of the contexts of one byte and of none.

    At most 256 rows reach the driver, one for each nearest byte.
    """
    def join(group: pd.DataFrame) -> pd.DataFrame:
        tops = np.stack([np.frombuffer(values).reshape(3, NODES) for values in group["values"]])
        zeros, ones, longer = tops.sum(axis=0)
        total, share = _mixed(kt_code(zeros, ones), longer)
        return pd.DataFrame({"byte": [(-1 - int(group["key"].iloc[0])) >> 8],
                             "values": [np.stack([zeros, ones, total, share]).tobytes()]})

    nearest = F.shiftright(-1 - F.col("key"), 8).alias("nearest")
    found = pairs.where("key < 0").groupBy(nearest).applyInPandas(join, "byte int, values binary")
    levels = np.zeros((256, 4, NODES))
    levels[:, 3] = 1
    for byte, values in found.collect():
        levels[byte] = np.frombuffer(values).reshape(4, NODES)
    zeros, ones, total, share = levels.transpose(1, 0, 2)
    _, root = _mixed(kt_code(zeros.sum(0), ones.sum(0)), total.sum(0))
    return zeros, ones, share, root


def _code_lengths(pairs: DataFrame) -> DataFrame:
    """``key, value``: the log10 probability of each run's last byte after those before it."""
    zeros, ones, share, root = _top_levels(pairs)
    levels = [(zeros, ones, share), (zeros.sum(0)[None], ones.sum(0)[None], root[None])]

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy()
            chance = np.frombuffer(b"".join(batch.column("values").to_pylist())).reshape(-1, 8)
            byte = keys[:, None] & 255
            node, bit = 1 << BITS | byte >> 8 - BITS, byte >> 7 - BITS & 1
            for zero, one, weight in levels:
                context = (keys >> 8 * DEPTH)[:, None] if len(zero) > 1 else 0
                n0, n1 = zero[context, node], one[context, node]
                estimate = (np.where(bit == 1, n1, n0) + 0.5) / (n0 + n1 + 1)
                part = np.where(np.isnan(chance), 1.0, weight[context, node])
                mixed = part * estimate + (1 - part) * np.nan_to_num(chance)
                chance = np.where(n0 + n1 > 0, mixed, np.nan)
            value = np.log10(np.where(np.isnan(chance), 0.5, chance)).sum(axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(value, pa.float32())],
                                             names=["key", "value"])

    return pairs.where("key >= 0").mapInArrow(finish, "key long, value float")


def count_corpus(docs: DataFrame) -> DataFrame:
    """``kind, key, count``: how often training documents hold each run of bytes and each word.

    Runs of bytes that only held-out documents hold are listed with count 0, as they are scored too.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {CONTEXTS: [], WORDS: []}
        size = 0
        for batch in batches:
            held = batch.column("held_out").to_numpy(zero_copy_only=False)
            rows = np.array(texts(batch, "text"), object)
            for part, learns in ((rows[~held], 1), (rows[held], 0)):
                for _, stream in streams(part.tolist()):
                    for kind, keys in ((CONTEXTS, stream.contexts()), (WORDS, stream.words()[0])):
                        if learns or kind == CONTEXTS:
                            keys, counts = np.unique(keys, return_counts=True)
                            found[kind].append((keys, counts * learns))
                            size += len(keys)
                    if size > 4_000_000:
                        found = {kind: [_summed(parts)] for kind, parts in found.items()}
                        size = sum(len(parts[0][0]) for parts in found.values())
                        if size > 2_000_000:
                            yield from _counted(found)
                            found, size = {CONTEXTS: [], WORDS: []}, 0
        yield from _counted({kind: [_summed(parts)] for kind, parts in found.items()})

    return (docs.select("held_out", "text").mapInArrow(count, "kind int, key long, count long")
            .groupBy("kind", "key").agg(F.sum("count").alias("count")))


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys = np.concatenate([np.zeros(0, np.int64), *(part[0] for part in parts)])
    counts = np.concatenate([np.zeros(0, np.int64), *(part[1] for part in parts)])
    keys, row = np.unique(keys, return_inverse=True)
    return keys, np.bincount(row, counts, len(keys)).astype(np.int64)


def _counted(found: dict[int, list]) -> Iterator[pa.RecordBatch]:
    for kind, [(keys, counts)] in found.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys), pa.array(counts)],
            names=["kind", "key", "count"])


def _held_table(folder: str, kind: int) -> KeyTable:
    """A table read from the shared folder, once per worker; those of earlier runs are let go."""
    for other in [other for other in _HELD if other[0] != folder]:
        del _HELD[other]
    if (folder, kind) not in _HELD:
        store, path = fs.FileSystem.from_uri(f"{folder}/kind={kind}")
        if store.get_file_info(path).type == fs.FileType.NotFound:
            return KeyTable(np.zeros(0, np.int64), np.zeros(0, np.float32))
        table = ds.dataset(path, filesystem=store, format="parquet").to_table(["key", "value"])
        _HELD[folder, kind] = KeyTable(table["key"].to_numpy(), table["value"].to_numpy())
    return _HELD[folder, kind]


_HELD: dict[tuple[str, int], KeyTable] = {}
LookUp = Callable[[int, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Scorer:
    """Scores texts, given how to look up values by kind and keys (0 where a table lacks a key)."""

    tokens: int
    vocabulary: int
    closed: int  # training documents

    def table(self, docs: pa.RecordBatch | pa.Table, look_up: LookUp) -> pa.Table:
        whole = self.tokens + SMOOTHING * (self.vocabulary + 1)
        floor, end = np.log10(SMOOTHING / whole), np.log10((self.closed + SMOOTHING) / whole)
        out = np.zeros((4, docs.num_rows))
        for part, stream in streams(texts(docs, "text")):
            keys, at = stream.words()
            times = look_up(WORDS, keys)
            out[0, part] = stream.sums(np.ones(len(at)), at) + 1
            out[1, part] = stream.sums(times > 0, at) + (self.closed > 0)
            above = np.log10(times / SMOOTHING + 1)
            out[2, part] = stream.sums(above, at) + (out[0, part] - 1) * floor + end
            out[3, part] = stream.sums(look_up(CONTEXTS, stream.contexts()), stream.places)
        counts = out[:2].astype(np.int64)
        return pa.table({
            "doc_id": docs.column("doc_id"), "held_out": docs.column("held_out"),
            "n_tokens": counts[0], "n_known": counts[1],
            "train_tokens": np.full(docs.num_rows, self.tokens, np.int64),
            "base_score": out[2], "score": out[3]})


def _score_in_place(rows: DataFrame, table: DataFrame, scorer: Scorer, folder: str) -> DataFrame:
    """Every worker reads the whole tables and scores the documents where they lie."""
    table.repartition("kind").write.partitionBy("kind").parquet(folder)

    def look_up(kind: int, keys: np.ndarray) -> np.ndarray:
        return _held_table(folder, kind).find(keys)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from scorer.table(batch, look_up).to_batches()

    return rows.mapInArrow(score, SCORES)


def _score_by_join(rows: DataFrame, table: DataFrame, scorer: Scorer, group_bytes: int) -> DataFrame:
    """Each group of neighbouring documents is joined with the entries that its texts need.

    A group asks for each entry once, so what is shuffled grows with the text and no task reads the
    table as a whole. The groups are written first, so a repeated task finds the same ones.
    """
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, before = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy().astype(np.int64)
            starts = before + np.cumsum(sizes) - sizes
            before += int(sizes.sum())
            yield batch.append_column("group", pa.array(first + starts // group_bytes))

    def wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in each_group(batches, ["group"]):
            keys = {CONTEXTS: [], WORDS: []}
            for _, stream in streams(texts(group, "text")):
                keys[CONTEXTS].append(np.unique(stream.contexts()))
                keys[WORDS].append(np.unique(stream.words()[0]))
            for kind, found in keys.items():
                found = np.unique(np.concatenate(found))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found), group["group"][0].as_py())),
                     pa.array(np.full(len(found), kind, np.int32)), pa.array(found)],
                    names=["group", "kind", "key"])

    def score(docs: pa.Table, entries: pa.Table) -> pa.Table:
        kinds, tables = entries["kind"].to_numpy(), {}
        for kind in (CONTEXTS, WORDS):
            own = entries.filter(pa.array(kinds == kind))
            tables[kind] = KeyTable(own["key"].to_numpy(), own["value"].to_numpy())
        return scorer.table(docs, lambda kind, keys: tables[kind].find(keys))

    grouped = reliable_checkpoint(rows.mapInArrow(
        number, "doc_id long, held_out boolean, text string, group long"))
    entries = grouped.select("group", "text").mapInArrow(
        wanted, "group long, kind int, key long").join(table, ["kind", "key"])
    return grouped.groupBy("group").cogroup(entries.groupBy("group")).applyInArrow(score, SCORES)


def score_documents(docs: DataFrame, folder: str, most_held: int = MOST_HELD,
                    group_bytes: int = GROUP_BYTES) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for every document.

    ``docs`` has ``doc_id``, ``text`` and the boolean ``held_out``; the model learns from rows where
    it is false (null is false). The model reads words joined by one space, with A-Z lower-cased, and
    a closing byte. ``score`` is its log10 probability of that text, and ``base_score`` that of a
    smoothed word-frequency model over the words and an end token. ``n_known`` counts the tokens that
    training documents hold.

    A null or empty text is its end alone. Repeated rows are documents of their own, further columns
    are ignored, and an empty table gives no rows. Without any training document every bit costs one
    bit. ``folder`` is a new folder that all executors reach. Tables of up to ``most_held`` entries
    are written there and held by every worker. Larger ones are joined with groups of documents of
    about ``group_bytes``, with the same scores.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce("held_out", F.lit(False)).alias("held_out"), "text")
    counted = reliable_checkpoint(count_corpus(rows))
    words = counted.where(F.col("kind") == WORDS)
    n_words, distinct, n_runs = counted.agg(
        F.sum(F.when(F.col("kind") == WORDS, F.col("count"))), F.count_if(F.col("kind") == WORDS),
        F.count_if(F.col("kind") == CONTEXTS)).first()
    closed = rows.where("not held_out").count()
    scorer = Scorer((n_words or 0) + closed, distinct + (closed > 0), closed)
    pairs = reliable_checkpoint(_weigh_pairs(counted.where(F.col("kind") == CONTEXTS),
                                            1 + n_runs // RUNS_PER_GROUP))
    table = _code_lengths(pairs).select(F.lit(CONTEXTS).alias("kind"), "key", "value").unionAll(
        words.select("kind", "key", F.col("count").cast("float").alias("value")))
    if max(n_runs, distinct) <= most_held:
        return _score_in_place(rows, table, scorer, folder)
    return _score_by_join(rows, table, scorer, group_bytes)


def lm_scoring_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores all documents with a model of the nine tenths that a checksum of their id picks."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    docs = read_table(spark, tables_dir, "documents").withColumn("held_out", held_out)
    return score_documents(docs, run_folder(spark, "context-tree"))
