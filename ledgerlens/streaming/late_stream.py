"""Keeping the transactions that arrive after their fraud window has closed.

The watermark is judged per message, by publish time, so the result doesn't depend on how the stream
is cut into micro-batches, as long as messages arrive in publish order. Each micro-batch leaves two
rows for the next one: the greatest event time so far at the last publish time, and before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.plans.ingest import WATERMARK_DELAY_SECONDS, WINDOW_SECONDS, judge_by_watermark
from ledgerlens.schemas import TRANSACTION_COLUMNS
from ledgerlens.session import ensure_utc, reliable_checkpoint, run_folder
from ledgerlens.sources.messages import accepted_rows, decode_messages
from ledgerlens.sources.tables import stream_table


def greatest_times(spark: SparkSession, output: str, batch_id: int) -> DataFrame | None:
    """What the micro-batches before ``batch_id`` left: greatest event times ``m`` by ``pub_us``."""
    return spark.read.parquet(f"{output}/greatest/batch={batch_id - 1}") if batch_id else None


def judge_lateness(batch: DataFrame, batch_id: int, output: str, delay_seconds: int,
                   window_seconds: int) -> DataFrame:
    """The micro-batch's accepted transactions, each with its window and whether it is ``late``.

    Leaves the greatest event times so far for the next micro-batch.
    """
    accepted = reliable_checkpoint(
        accepted_rows(decode_messages(batch), "message_id", "publish_time", *TRANSACTION_COLUMNS)
        .withColumns({"pub_us": F.unix_micros("publish_time"), "ev_us": F.unix_micros("timestamp")}))
    earlier = greatest_times(batch.sparkSession, output, batch_id)
    times = accepted.select("pub_us", F.col("ev_us").alias("m"))
    if earlier is not None:
        times = times.unionByName(earlier)
    last = F.col("pub_us") == F.lit(times.agg(F.max("pub_us")).first()[0])
    (times.groupBy(last.alias("last")).agg(F.max("pub_us").alias("pub_us"), F.max("m").alias("m"))
     .drop("last").write.mode("overwrite").parquet(f"{output}/greatest/batch={batch_id}"))
    return judge_by_watermark(accepted, delay_seconds, window_seconds, earlier)


def write_late_rows(judged: DataFrame, output: str, batch_id: int, window_seconds: int) -> None:
    window_end = F.timestamp_micros(F.unix_micros("window_start") + F.lit(window_seconds * 1_000_000))
    judged.where("late").select(
        "message_id", "window_start", window_end.alias("window_end"), *TRANSACTION_COLUMNS).write.mode(
            "overwrite").parquet(f"{output}/late/batch={batch_id}")


def start_late_message_stream(messages: DataFrame, output: str, checkpoint: str,
                              delay_seconds: int = WATERMARK_DELAY_SECONDS,
                              window_seconds: int = WINDOW_SECONDS,
                              available_now: bool = True) -> StreamingQuery:
    """Write each late transaction, with its closed window, under ``output``.

    A replayed micro-batch overwrites its own folders, so a restart neither loses nor repeats rows.
    """
    def keep_late(batch: DataFrame, batch_id: int) -> None:
        write_late_rows(judge_lateness(batch, batch_id, output, delay_seconds, window_seconds),
                        output, batch_id, window_seconds)

    writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(keep_late)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def late_transactions(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(f"{output}/late").drop("batch")


def fraud_windows_late_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the captured messages and return the transactions that came too late."""
    ensure_utc(spark)
    folder = run_folder(spark, "fraud_windows_late_rows")
    start_late_message_stream(stream_table(spark, tables_dir, "tx_messages"), f"{folder}/out",
                              f"{folder}/checkpoint").awaitTermination()
    return late_transactions(spark, f"{folder}/out")
