"""Fraud windows computed continuously from the transaction stream.

The stream carries a watermark of the greatest event time seen minus a delay (one minute by
default). The state holds each open window's tallies; when the watermark passes a window's end they
are emitted together, once, and summarised in that micro-batch. A transaction read after its window
was closed is dropped; a second query keeps those transactions, so they can be counted.
"""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.operators.windows import (
    DEFAULT_DURATION, DEFAULT_THRESHOLD, HIGH_RISK, summarise_windows, window_tallies,
)
from ledgerlens.schemas import FRAUD_WINDOWS
from ledgerlens.session import ensure_utc, run_folder
from ledgerlens.sources.sinks import create_empty_table, start_batch_writer
from ledgerlens.sources.tables import stream_table

DEFAULT_DELAY = "1 minute"
CHAINED_STATE = "spark.sql.streaming.statefulOperator.allowMultiple"

_settings = threading.Lock()


@contextmanager
def _lateness_by_current_watermark(spark: SparkSession) -> Iterator[None]:
    """Streams started inside drop a row once its window is closed; they may hold one state operator.

    By default Spark allows several in a row, and then judges late rows by the watermark of the
    micro-batch before, so a row of a window that is just closing would still count. A stream copies
    the session's settings when it starts, so the session's own value is put back right after.
    """
    with _settings:
        previous = spark.conf.get(CHAINED_STATE, None)
        spark.conf.set(CHAINED_STATE, "false")
        try:
            yield
        finally:
            if previous is None:
                spark.conf.unset(CHAINED_STATE)
            else:
                spark.conf.set(CHAINED_STATE, previous)


def start_fraud_windows_stream(tx_stream: DataFrame, table_path: str, checkpoint: str,
                               delay: str = DEFAULT_DELAY, available_now: bool = True,
                               high_risk_only: bool = False, duration: str = DEFAULT_DURATION,
                               threshold: float = DEFAULT_THRESHOLD) -> StreamingQuery:
    """Append closed windows to the existing fraud window table at ``table_path``.

    The table is never created here. Restarts with the same ``checkpoint`` neither lose nor repeat a
    window.
    """
    def summarise(tallies: DataFrame) -> DataFrame:
        windows = summarise_windows(tallies, duration, threshold)
        return windows.where(F.col("risk_level") == HIGH_RISK) if high_risk_only else windows

    tallies = window_tallies(tx_stream.withWatermark("timestamp", delay), duration)
    with _lateness_by_current_watermark(tx_stream.sparkSession):
        return start_batch_writer(tallies, table_path, checkpoint, available_now, summarise)


def start_late_rows_stream(tx_stream: DataFrame, output: str, checkpoint: str,
                           delay: str = DEFAULT_DELAY, duration: str = DEFAULT_DURATION,
                           available_now: bool = True) -> StreamingQuery:
    """Keep the transactions that the window stream drops as late, each with its window.

    Every micro-batch writes its late rows and the greatest timestamp so far under its own number, and
    reads that of the batch before it. Give both streams the same source options, so that they read the
    same files in each micro-batch.
    """
    spark = tx_stream.sparkSession

    def keep_late(batch: DataFrame, batch_id: int) -> None:
        before = spark.read.parquet(
            f"{output}/greatest/batch={batch_id - 1}").first()[0] if batch_id else None
        before = F.lit(before).cast("timestamp")
        batch.agg(F.greatest(F.max("timestamp"), before).alias("greatest")).write.mode(
            "overwrite").parquet(f"{output}/greatest/batch={batch_id}")
        closed = before - F.expr(f"INTERVAL {delay}")
        late = batch.withColumn("window", F.window("timestamp", duration)).where(
            F.col("window.end") <= closed)
        late.select("*", F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end")).drop("window").write.mode(
                        "overwrite").parquet(f"{output}/late/batch={batch_id}")

    writer = tx_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(keep_late)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def late_rows(spark: SparkSession, output: str) -> DataFrame:
    """The dropped transactions so far; their number is the count of late rows."""
    return spark.read.parquet(f"{output}/late").drop("batch")


def _run(spark: SparkSession, tables_dir: str, job: str, high_risk_only: bool) -> DataFrame:
    ensure_utc(spark)
    folder = run_folder(spark, job)
    table = create_empty_table(spark, folder + "/table", FRAUD_WINDOWS)
    query = start_fraud_windows_stream(stream_table(spark, tables_dir, "transactions_raw"), table,
                                       folder + "/checkpoint", high_risk_only=high_risk_only)
    late = start_late_rows_stream(stream_table(spark, tables_dir, "transactions_raw"),
                                  folder + "/late", folder + "/late_checkpoint")
    query.awaitTermination()
    late.awaitTermination()
    return spark.read.parquet(table)


def fraud_windows_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed transactions through the fraud window job and return the table.

    The fraud window table is created empty first, standing for the existing warehouse table.
    """
    return _run(spark, tables_dir, "fraud_windows_stream", high_risk_only=False)


def high_risk_window_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert rows for closed windows whose fraud rate reaches the high-risk threshold."""
    return _run(spark, tables_dir, "high_risk_window_alerts", high_risk_only=True)


def _closed_windows_sql(extra: str = "") -> str:
    from ledgerlens.plans.fraud import FRAUD_WINDOWS_SQL
    return f"""
WITH w AS ({FRAUD_WINDOWS_SQL})
SELECT * FROM w
WHERE window_end <= (SELECT make_timestamp(epoch_us(MAX("timestamp")) - 60000000)
                     FROM transactions_raw) {extra}
"""


# Read as one micro-batch, the stream's final result is the batch summary limited to the windows
# the watermark (greatest event time minus one minute) has closed.
FRAUD_WINDOWS_STREAM_SQL = _closed_windows_sql()
HIGH_RISK_WINDOW_ALERTS_SQL = _closed_windows_sql("AND risk_level = 'HIGH_RISK'")
