"""Near-duplicate embedding vectors by random-hyperplane hashing.

The signs of a vector's products with random hyperplanes are its bucket; several tables of
hyperplanes each get a bucket of their own. Only the signs are shuffled to the buckets. Vectors of a
bucket whose signs agree nearly as often as those of close vectors follow, and are compared by exact
cosine. A pair that meets in several tables is counted in the first one only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.arrow_text import each_group
from ledgerlens.llm.buckets import comparison_tasks, large_buckets
from ledgerlens.llm.components import connected_components
from ledgerlens.session import reliable_checkpoint
from ledgerlens.sources.tables import read_table

MIN_COSINE = 0.98
MISSED = 2e-4  # the share of pairs at the threshold that no table may bring together
LEAST_BITS = 10
BLOCK_ROWS = 1024
MOST_SENT_TO_ALL = 1_000_000  # rows of the table of large buckets, of about 30 bytes each
SEED = 11


def hash_shape(largest: int, min_cosine: float, block_rows: int) -> tuple[int, int]:
    """Numbers of tables and of bits per table for labels of up to ``largest`` vectors.

    There are enough bits for unrelated vectors of a label to fill buckets of at most about
    ``block_rows`` rows, and enough tables to keep the share of missed pairs.
    """
    bits = max(LEAST_BITS, (largest // block_rows).bit_length())
    same = (1 - np.arccos(min_cosine) / np.pi) ** bits
    return (int(np.ceil(np.log(MISSED) / np.log1p(-same))) if same < 1 else 1), bits


def most_differing(signs: int, min_cosine: float) -> int:
    """How many of the signs of a pair at the threshold may differ: six deviations above the mean."""
    share = np.arccos(min_cosine) / np.pi
    return int(np.ceil(signs * share + 6 * np.sqrt(signs * share * (1 - share))))


def hyperplane_signs(vectors: np.ndarray, signs: int, seed: int) -> np.ndarray:
    """A row per vector: on which side of each random hyperplane it lies."""
    return vectors @ np.random.default_rng(seed).standard_normal((vectors.shape[1], signs)) > 0


def bucket_codes(signs: np.ndarray, tables: int) -> np.ndarray:
    """A row per vector and a column per table: that table's share of the signs as a number."""
    signs = signs.reshape(len(signs), tables, -1)
    return signs @ (1 << np.arange(signs.shape[2]))


def _stacked(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A list column whose lists are equally long and without nulls, as a matrix of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    # Squares of very small or very large entries would leave the range of doubles.
    largest = np.abs(values).max(axis=1, initial=0, keepdims=True)
    return values / np.where(largest > 0, largest, 1)


def _similar(signs: np.ndarray, most: int) -> np.ndarray:
    """Which pairs differ in at most ``most`` signs."""
    sides = np.where(signs, np.float32(1), np.float32(-1))
    return sides @ sides.T >= signs.shape[1] - 2 * most


def _linked(vectors: np.ndarray, min_cosine: float) -> np.ndarray:
    """Which pairs have a cosine of at least ``min_cosine``."""
    lengths = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    return vectors @ vectors.T >= min_cosine * np.outer(lengths, lengths)


def _unpacked(column: pa.ChunkedArray, signs: int) -> np.ndarray:
    packed = np.frombuffer(b"".join(column.to_pylist()), np.uint8)
    return np.unpackbits(packed.reshape(len(column), -1), axis=1, count=signs)


def _counted_here(close: np.ndarray, rows: pa.Table, signs: np.ndarray, tables: int) -> np.ndarray:
    """The pairs of ``close`` that the task of ``rows`` has to count."""
    np.fill_diagonal(close, False)
    if rows["low"][0] != rows["high"][0]:  # pairs within a block have a task of their own
        blocks = rows["block"].to_numpy()
        close &= blocks[:, None] != blocks
    table = rows["slot"][0].as_py() >> signs.shape[1] // tables
    codes = bucket_codes(signs, tables)[:, :table]
    a, b = np.nonzero(close)
    met = (codes[a] == codes[b]).any(axis=1)
    close[a[met], b[met]] = False
    return close


def _spanning(close: np.ndarray) -> np.ndarray:
    """For each row, the first row of its connected component."""
    root = np.arange(len(close))
    while True:
        least = np.minimum(root, np.where(close, root, len(close)).min(axis=1, initial=len(close)))
        least = least[least]
        if (least == root).all():
            return root
        root = least


def close_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, seed: int = SEED,
                  block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links between distinct vectors: ``a, b, links``.

    ``vectors`` has ``label, first, copies, embedding`` with one row per distinct vector. For every
    vector ``a`` with a close one in a task, ``links`` counts the rows close to it and not counted
    elsewhere, and ``b`` is a vector of the same component.
    """
    sized = vectors.withColumn("dimensions", F.size("embedding"))
    largest = sized.groupBy("label", "dimensions").count().agg(F.max("count")).first()[0] or 0
    tables, bits = hash_shape(largest, min_cosine, block_rows)
    most = most_differing(tables * bits, min_cosine)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("dimensions").to_numpy()
            for dimensions in np.unique(lengths):
                part = batch.filter(pa.array(lengths == dimensions))
                signs = hyperplane_signs(_stacked(part.column("embedding")), tables * bits, seed)
                packed = pa.array([row.tobytes() for row in np.packbits(signs, axis=1)], pa.binary())
                rows = pa.array(np.repeat(np.arange(part.num_rows), tables))
                slots = bucket_codes(signs, tables) + (np.arange(tables) << bits)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(name).take(rows) for name in ("label", "dimensions", "first")),
                     packed.take(rows), pa.array(slots.ravel(), pa.int64())],
                    names=["label", "dimensions", "first", "signs", "slot"])

    keyed = sized.select("label", "dimensions", "first", "embedding").mapInArrow(
        hashed, "label long, dimensions int, first long, signs binary, slot long")
    key = ["label", "dimensions", "slot"]
    task = [*key, "low", "high"]
    large = reliable_checkpoint(large_buckets(keyed, key, block_rows))
    if large.count() <= MOST_SENT_TO_ALL:
        large = F.broadcast(large)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The vectors of each task that have a similar one there."""
        for rows in each_group(batches, task):
            if rows.num_rows < 2:
                continue
            signs = _unpacked(rows["signs"], tables * bits)
            pairs = _counted_here(_similar(signs, most), rows, signs, tables)
            yield from rows.filter(pa.array(pairs.any(axis=1))).to_batches()

    chosen = comparison_tasks(keyed, key, "first", block_rows, large).select(
        *task, "block", "first", "signs").mapInArrow(
        choose, "label long, dimensions int, slot long, low int, high int, block int, first long, "
                "signs binary")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in each_group(batches, task):
            if rows.num_rows < 2:
                continue
            vector = _stacked(rows["embedding"])
            close = _counted_here(_linked(vector, min_cosine), rows,
                                  _unpacked(rows["signs"], tables * bits), tables)
            linked = np.flatnonzero(close.any(axis=1))
            first = rows["first"].to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pa.array(first[linked]), pa.array(first[_spanning(close)[linked]]),
                 pa.array(close[linked] @ rows["copies"].to_numpy())], names=["a", "b", "links"])

    return (chosen.join(vectors.select("first", "copies", "embedding"), "first")
            .repartition(*task).sortWithinPartitions(*task)
            .select(*task, "block", "first", "signs", "copies", "embedding")
            .mapInArrow(compare, "a long, b long, links long"))


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE,
                           **options) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors``.

    Rows link when their labels are equal and the cosine of their ``embedding`` is at least
    ``min_cosine``. ``n_links`` counts the other rows linked directly, ``component_id`` is the
    smallest ``vec_id`` reachable, and ``kept`` marks the row that bears it.

    Rows with a null label, or a vector that is null, empty, zero or holds null or non-finite
    components, link with nothing; so do vectors of different lengths. Equal vectors count as copies
    and are compared once. Further columns are ignored. An empty table gives no rows.

    A pair at the threshold is found with probability 0.9998, and closer pairs more surely still.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                          F.col("label").cast("long").alias("label"), "embedding")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < F.lit(float("inf"))))
    usable = (F.col("label").isNotNull() & F.coalesce(finite, F.lit(False))
              & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull())
    groups = reliable_checkpoint(rows.where(usable).groupBy("label", "embedding").agg(
        F.min("vec_id").alias("first"), F.count("*").alias("copies")))
    links = reliable_checkpoint(close_vectors(groups, min_cosine, **options))
    classes = connected_components(links)
    counts = links.groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("links"))
    named = (groups.join(counts, "first", "left")
             .join(classes, F.col("first") == F.col("node"), "left")
             .select(F.col("label").alias("_label"), F.col("embedding").alias("_embedding"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "first").alias("component_id")))
    found = rows.join(named, usable & (F.col("label") == F.col("_label"))
                      & (F.col("embedding") == F.col("_embedding")), "left")
    component = F.coalesce("component_id", "vec_id")
    return found.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                        component.alias("component_id"),
                        F.col("vec_id").eqNullSafe(component).alias("kept"))


def vector_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))
