"""Incremental settlement load: each newly arrived settlement file loaded exactly once.

The landing folder is read with the text file source, which records in its checkpoint which files
each micro-batch took, so a file is never taken twice, even across restarts; a resent file under a
new name is a new file. Each micro-batch is numbered into lines per file, put through the
settlement line transform, and written to per-batch folders; a batch replayed after a failure
overwrites its own folders, so the output stays exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.sources.settlement_files import (
    accepted_settlements, number_lines, parse_settlement_lines, raw_lines, rejected_lines,
)
from ledgerlens.sources.tables import ANY_AGE


def landing_stream(spark: SparkSession, landing: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """The lines of settlement files as a stream, ready for ``number_lines``."""
    reader = spark.readStream.format("text").option("lineSep", "\n").option(
        "maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return raw_lines(reader.load(landing))


def start_settlement_load(spark: SparkSession, landing: str, output: str, checkpoint: str,
                          max_files_per_trigger: int | None = None,
                          available_now: bool = True,
                          line_transform: Callable[[DataFrame], DataFrame] = parse_settlement_lines
                          ) -> StreamingQuery:
    """Load every file in ``landing`` not loaded before into ``output``.

    Accepted rows go to ``output/settlements/batch=N``, rejected lines with their reason to
    ``output/rejects/batch=N``. ``line_transform`` turns numbered lines into settlement columns
    plus ``reject_reason``; it defaults to the standard line rules and can be replaced, as with
    ``DataFrame.transform``, for a file layout that needs other rules.
    """
    def load_batch(batch: DataFrame, batch_id: int) -> None:
        # Cached so that both outputs read and parse the files once.
        parsed = number_lines(batch).transform(line_transform).persist()
        accepted_settlements(parsed).write.mode("overwrite").parquet(
            f"{output}/settlements/batch={batch_id}")
        rejected_lines(parsed).write.mode("overwrite").parquet(
            f"{output}/rejects/batch={batch_id}")
        parsed.unpersist()

    writer = (landing_stream(spark, landing, max_files_per_trigger).writeStream
              .option("checkpointLocation", checkpoint).foreachBatch(load_batch))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def loaded_settlements(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(f"{output}/settlements").drop("batch")


def loaded_rejects(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(f"{output}/rejects").drop("batch")
