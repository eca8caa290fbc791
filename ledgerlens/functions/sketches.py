"""Approximate distinct counts with mergeable HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# log2 of the sketch's bucket count: 2^14 buckets give a relative standard error near 0.8%.
DISTINCT_LG_K = 14


def distinct_sketch(col: str | Column, lg_k: int = DISTINCT_LG_K) -> Column:
    """A mergeable sketch of a column's distinct non-null values.

    The sketch skips empty strings, so values are sketched with a letter in front.
    """
    value = F.col(col) if isinstance(col, str) else col
    return F.hll_sketch_agg(F.concat(F.lit("v"), value.cast("string")), lg_k)


def sketch_estimate(sketch: Column) -> Column:
    """The number of distinct values in a sketch, as a double."""
    return F.hll_sketch_estimate(sketch).cast("double")


def approx_distinct(col: str | Column, lg_k: int = DISTINCT_LG_K) -> Column:
    """Estimated number of distinct non-null values, as a double.

    The DataSketches HLL sketch starts as a short list of hashes and only grows to its full
    ``2^lg_k`` buckets when a group holds many values, so a grouping with many small groups stays
    cheap, while large groups keep the full accuracy. Sketches merge map-side and in streaming
    state like any other aggregate buffer.
    """
    return sketch_estimate(distinct_sketch(col, lg_k))
