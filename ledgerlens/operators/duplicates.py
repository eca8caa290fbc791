"""Copies and versions of keyed rows.

Both counts come from two ordinary aggregations: rows are first counted per key and full row
(exact copies collapse map-side, so a hot key costs one row per task), then per key. Nothing is
collected per key, and no pair of rows is ever formed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def copies_and_versions(df: DataFrame, key: str, columns: Sequence[str],
                        extra: Sequence[Column] = ()) -> DataFrame:
    """Per non-null ``key`` seen on two or more rows: ``copies`` (rows) and ``versions``
    (distinct rows over ``columns``, a null equal to a null), plus any ``extra`` aggregates over
    the distinct rows."""
    distinct_rows = (df.where(F.col(key).isNotNull())
                       .groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies")))
    return (distinct_rows.groupBy(key)
                         .agg(F.sum("_copies").cast("long").alias("copies"),
                              F.count(F.lit(1)).cast("long").alias("versions"), *extra)
                         .where(F.col("copies") >= 2))
