"""Whitening embedding vectors along their leading principal components.

Entries are first put on an integer grid, so sums are exact whatever the order in which tasks finish.
Executors add up the covariance; its leading eigenvectors are found by spectrum slicing, on a matrix
whose size depends on the vectors' dimension only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.spectrum import leading_eigenpairs
from ledgerlens.sources.tables import read_table

COMPONENTS = 8
GRID = 1024
OFFSET = 100_000
LARGEST = 2.0 ** 52 / GRID


@dataclass
class Whitening:
    """What was learnt from ``count`` vectors: grid sums, and components with falling eigenvalues."""

    count: int
    sums: np.ndarray
    eigenvalues: np.ndarray
    components: np.ndarray
    trace: float

    def apply(self, grid: np.ndarray) -> np.ndarray:
        """The centred vectors' projections on the components, each with variance 1."""
        return (grid - self.sums / self.count) @ self.components.T / np.sqrt(self.eigenvalues)


def _grids(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """The usable vectors of a batch on the grid, as one matrix for each length."""
    lengths = pc.list_value_length(batch.column("embedding"))
    for length in pc.unique(lengths.drop_null()).to_pylist():
        part = batch.filter(pc.equal(lengths, length))
        values = part.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(float)
        values = values.reshape(part.num_rows, length)
        usable = (np.abs(values) < LARGEST).all(axis=1)  # false for entries that aren't a number
        yield (part.column("vec_id").filter(pa.array(usable)),
               np.floor(GRID * values[usable]).astype(np.int64) + OFFSET)


def _rows_of(vectors: DataFrame) -> DataFrame:
    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")


def _totals(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Number and exact sums of the vectors of the commonest length."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, tuple[int, np.ndarray]] = {}
        for batch in batches:
            for _, grid in _grids(batch):
                count, sums = totals.get(grid.shape[1], (0, 0))
                totals[grid.shape[1]] = count + len(grid), sums + grid.sum(axis=0)
        for length, (count, sums) in totals.items():
            yield pa.RecordBatch.from_pydict({
                "length": np.full(length, length), "position": np.arange(length),
                "count": np.full(length, count), "total": sums})

    by_position = (_rows_of(vectors)
                   .mapInArrow(add, "length long, position long, count long, total long")
                   .groupBy("length", "position").agg(F.sum("count").alias("count"),
                                                      F.sum("total").alias("total")))
    found = (by_position.groupBy("length")
             .agg(F.max("count").alias("count"),
                  F.array_sort(F.collect_list(F.struct("position", "total"))).alias("totals"))
             .orderBy(F.desc("count"), F.desc("length")).first())
    if not found:
        return 0, np.zeros(0, np.int64)
    return found["count"], np.array([total for _, total in found.totals], np.int64)


def _covariance(vectors: DataFrame, count: int, length: int,
                centred: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The covariance of ``centred(grid)``, which has ``size`` columns, over vectors of one length."""
    upper = np.triu_indices(size)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((size, size))
        for batch in batches:
            for _, grid in _grids(batch):
                if grid.shape[1] == length:
                    rows = centred(grid)
                    products += rows.T @ rows
        yield pa.RecordBatch.from_pydict({"cell": np.arange(len(upper[0])), "total": products[upper]})

    cells = _rows_of(vectors).mapInArrow(add, "cell long, total double").groupBy("cell").agg(
        F.sum("total").alias("total")).collect()
    matrix = np.zeros((size, size))
    for cell, total in cells:
        i, j = upper[0][cell], upper[1][cell]
        matrix[i, j] = matrix[j, i] = total / count
    return matrix


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Learns from every usable row of ``vectors``; see ``whitened_vectors`` for which those are.

    Components along which the vectors don't vary cannot be scaled to variance 1 and are left out, so
    there may be fewer than ``components``, or none.
    """
    count, sums = _totals(vectors)
    if not count:
        return Whitening(0, sums, np.zeros(0), np.zeros((0, 0)), 0.0)
    mean = sums / count
    covariance = _covariance(vectors, count, len(sums), lambda grid: grid - mean, len(sums))
    trace = float(covariance.trace())
    values, axes = leading_eigenpairs(covariance, components)
    varies = values > len(sums) * np.finfo(float).eps * trace
    return Whitening(count, sums, values[varies], axes[varies], trace)


def identity_error(vectors: DataFrame, fit: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, in its worst entry."""
    size = len(fit.eigenvalues)
    if not size:
        return 0.0
    found = _covariance(vectors, fit.count, len(fit.sums), fit.apply, size)
    return float(np.abs(found - np.eye(size)).max())


def whitened_vectors(vectors: DataFrame, fit: Whitening) -> DataFrame:
    """``vec_id, deviation, whitened`` for every usable row of ``vectors``.

    ``whitened`` has one entry for each component. ``deviation`` is the exact squared distance of
    ``count`` times the grid vector from the sum of all grid vectors, or null beyond a long's range.

    Rows whose ``embedding`` is null, or holds null or non-finite entries or ones beyond the grid
    (4e12), are left out, and so are those whose length isn't the commonest one. Repeated rows are kept and count each time; further
    columns are ignored. An empty table gives no rows.
    """
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, grid in _grids(batch):
                if grid.shape[1] != len(fit.sums) or not len(fit.eigenvalues):
                    continue
                away = grid * fit.count - fit.sums
                far = ((grid * float(fit.count) - fit.sums) ** 2).sum(axis=1) >= 2.0 ** 63
                made = fit.apply(grid)
                ends = np.arange(0, made.size + 1, made.shape[1], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array((away * away).sum(axis=1), mask=far),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(made.ravel()))],
                    names=["vec_id", "deviation", "whitened"])

    return _rows_of(vectors).mapInArrow(apply, "vec_id long, deviation long, whitened array<double>")


def whitening_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A row for each usable vector and component, with the fit's own measures beside it."""
    vectors = read_table(spark, tables_dir, "embeddings")
    fit = fit_whitening(vectors)
    explained = F.array(*[F.lit(float(value / fit.trace)) for value in fit.eigenvalues])
    return whitened_vectors(vectors, fit).select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fit.count).cast("long").alias("n"),
        "deviation", "whitened",
        F.element_at(explained.cast("array<double>"), F.col("place") + 1).alias("explained"),
        F.lit(identity_error(vectors, fit)).alias("identity_error"))
