"""Arg-max as an aggregate, usable in batch and streaming aggregations alike."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def top_key(key: Column, measure: Column) -> Column:
    """The key with the largest measure; ties go to the smallest key by code point.

    ``min_by`` over ``(-measure, key)`` is a plain aggregate with a partial (map-side) phase, so,
    unlike ``row_number`` over a window, it works on a stream and never gathers a group in one
    place. Rows whose measure is null are ignored.
    """
    rank = F.struct((-measure).alias("m"), key.alias("k"))
    return F.min_by(key, F.when(measure.isNotNull(), rank))
