"""Dealing the rows of hash buckets out to comparison tasks of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def large_buckets(rows: DataFrame, key: list[str], block_rows: int) -> DataFrame:
    """``key, _blocks`` for every bucket of more than ``block_rows`` rows."""
    return (rows.groupBy(*key).agg(F.count("*").alias("_rows")).where(F.col("_rows") > block_rows)
            .select(*key, F.ceil(F.col("_rows") / block_rows).cast("int").alias("_blocks")))


def comparison_tasks(rows: DataFrame, key: list[str], row_id: str, block_rows: int,
                     large: DataFrame | None = None) -> DataFrame:
    """Adds ``block, low, high`` so that every pair of rows of a bucket meets in one task.

    A bucket of up to ``block_rows`` rows is one task. A larger one is cut into blocks by a hash of
    ``row_id``, and each pair of blocks (also a block with itself) is a task, so a bucket that holds
    a third of all rows spreads over the cluster and no pair is lost. The table of large buckets has
    at most one row per ``block_rows`` input rows; Spark picks its join by the measured size, unless
    the caller hands in that table. The result is sorted by ``key, low, high`` within partitions.
    """
    if large is None:
        large = large_buckets(rows, key, block_rows)
    dealt = (rows.join(large, key, "left")
             .withColumn("_blocks", F.coalesce("_blocks", F.lit(1)))
             .withColumn("block", F.pmod(F.xxhash64(row_id), "_blocks").cast("int"))
             .withColumn("_other", F.explode(F.expr("sequence(0, _blocks - 1)")))
             .withColumn("low", F.least("block", "_other"))
             .withColumn("high", F.greatest("block", "_other"))
             .drop("_blocks", "_other"))
    task = [*key, "low", "high"]
    return dealt.repartition(*task).sortWithinPartitions(*task)
