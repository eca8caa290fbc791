"""Fraud windows published when they close and corrected when late transactions arrive.

One query decides for every transaction whether it is late and feeds both outputs, so the published
windows and the late transactions always agree. Each micro-batch stores tallies of its own rows; a
window that closes, or that late rows reach, is summed up again from the tallies of its day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions.timestamps import utc_date
from ledgerlens.operators.windows import summarise_windows, window_tallies
from ledgerlens.plans.ingest import WATERMARK_DELAY_SECONDS, WINDOW_SECONDS
from ledgerlens.schemas import FRAUD_WINDOW_COLUMNS
from ledgerlens.session import ensure_utc, run_folder
from ledgerlens.sources.tables import stream_table
from ledgerlens.streaming.late_stream import greatest_times, judge_lateness, write_late_rows


TALLIES = ("window struct<start timestamp, end timestamp>, dim string, key string, n long, "
           "volume decimal(28,2), flagged long, flagged_volume decimal(28,2), late boolean, "
           "batch int, day date")


def _added(tallies: DataFrame, duration: str) -> DataFrame:
    return tallies.groupBy(F.window("window.start", duration).alias("window"), "dim", "key").agg(
        *[F.sum(name).alias(name) for name in ("n", "volume", "flagged", "flagged_volume")])


def _summarised(tallies: DataFrame, duration: str) -> DataFrame:
    """Windows over all rows, with the number of late ones and the risk level without them."""
    first = summarise_windows(_added(tallies.where("not late"), duration), duration).select(
        "window_start", F.col("risk_level").alias("first_risk_level"))
    late = tallies.where("dim = 'm'").groupBy(F.col("window.start").alias("window_start")).agg(
        F.coalesce(F.sum(F.when(F.col("late"), F.col("n"))), F.lit(0)).alias("late_transactions"))
    return (summarise_windows(_added(tallies, duration), duration).join(late, "window_start")
            .join(first, "window_start", "left")
            .select(*FRAUD_WINDOW_COLUMNS, "late_transactions", "first_risk_level"))


def start_revised_windows_stream(messages: DataFrame, output: str, checkpoint: str,
                                 delay_seconds: int = WATERMARK_DELAY_SECONDS,
                                 window_seconds: int = WINDOW_SECONDS,
                                 available_now: bool = True) -> StreamingQuery:
    """Write windows and late transactions under ``output``; read them with ``current_windows`` and
    ``late_transactions``.

    Messages must arrive in publish order; how they are cut into micro-batches changes no result. A
    repeated micro-batch overwrites its own folders and reads only those of the ones before.
    """
    duration = f"{window_seconds} seconds"

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = greatest_times(spark, output, batch_id)
        judged = judge_lateness(batch, batch_id, output, delay_seconds, window_seconds)
        write_late_rows(judged, output, batch_id, window_seconds)
        tallies = window_tallies(judged.where("not late"), duration).withColumn("late", F.lit(False)
                  ).unionByName(window_tallies(judged.where("late"), duration)
                                .withColumn("late", F.lit(True)))
        tallies.withColumn("day", utc_date(F.col("window.start"))).write.mode("overwrite").partitionBy(
            "day").parquet(f"{output}/tallies/batch={batch_id}")

        def closed(times: DataFrame | None):
            greatest = times and times.agg(F.max("m")).first()[0]
            ends = F.unix_micros(F.col("window.end")) + delay_seconds * 1_000_000
            return F.lit(False) if greatest is None else ends <= greatest

        stored = (spark.read.schema(TALLIES).parquet(f"{output}/tallies").where(F.col("batch") <= batch_id)
                  .where(closed(greatest_times(spark, output, batch_id + 1))))
        changed = stored.where((F.col("batch") == batch_id) | ~closed(before)).select(
            "day", "window").distinct()
        _summarised(stored.join(changed, ["day", "window"], "left_semi"), duration).write.mode(
            "overwrite").parquet(f"{output}/windows/batch={batch_id}")

    writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_windows(spark: SparkSession, output: str) -> DataFrame:
    """Each published window as last revised."""
    revisions = spark.read.parquet(f"{output}/windows")
    row = F.struct(*[column for column in revisions.columns if column != "batch"])
    return revisions.groupBy("window_start").agg(F.max_by(row, "batch").alias("row")).select("row.*")


def fraud_windows_revised_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the captured messages and return the windows with their corrections."""
    ensure_utc(spark)
    folder = run_folder(spark, "fraud_windows_revised")
    start_revised_windows_stream(stream_table(spark, tables_dir, "tx_messages"), f"{folder}/out",
                                 f"{folder}/checkpoint").awaitTermination()
    return current_windows(spark, f"{folder}/out")
