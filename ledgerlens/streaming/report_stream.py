"""Settlement reports kept up to date by reading only newly delivered files.

Each micro-batch adds its files' totals to those stored by the one before and writes both reports
from them, so a refresh costs as much as its new files, however many were counted before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions.rounding import exact_percent, safe_money_sum
from ledgerlens.sources.settlement_files import (
    accepted_settlements, number_lines, parse_settlement_lines,
)
from ledgerlens.streaming.settlement_stream import landing_stream

AMOUNTS = {"gross": "settled_amount", "fees": "fee_amount", "net": "net_amount"}


def settlement_totals(s: DataFrame) -> DataFrame:
    """Rows and sums per status and card network; all reports are sums of these."""
    return s.groupBy("settlement_status", "card_type").agg(
        F.count(F.lit(1)).alias("settlements"),
        *[safe_money_sum(F.col(column)).alias(name) for name, column in AMOUNTS.items()])


def settlement_reports(totals: DataFrame) -> DataFrame:
    """The settlement summary by status and the fee analysis of settled rows by card network."""
    settled = F.col("settlement_status") == "SETTLED"
    groups = F.array(F.struct(F.lit("settlement_summary").alias("report"),
                              F.col("settlement_status").alias("group_value")),
                     F.when(settled, F.struct(F.lit("fee_analysis").alias("report"),
                                              F.col("card_type").alias("group_value"))))
    return (totals.select("settlements", *AMOUNTS, F.inline(F.array_compact(groups)))
            .groupBy("report", "group_value")
            .agg(F.sum("settlements").alias("settlements"),
                 *[safe_money_sum(F.col(name)).alias(name) for name in AMOUNTS])
            .withColumn("fee_pct", exact_percent(F.col("fees"), F.col("gross"), 3)))


def start_report_refresh(spark: SparkSession, landing: str, output: str, checkpoint: str,
                         max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Add every file in ``landing`` that no earlier run counted to the reports under ``output``.

    The checkpoint records which files were taken. A micro-batch that is repeated after a failure
    starts from the same stored totals and overwrites its own folders, so no file counts twice.
    """
    def refresh(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        totals = settlement_totals(accepted_settlements(parse_settlement_lines(number_lines(batch))))
        if batch_id:
            totals = totals.unionByName(session.read.parquet(f"{output}/totals/batch={batch_id - 1}"))
        merged = totals.groupBy("settlement_status", "card_type").agg(
            F.sum("settlements").alias("settlements"),
            *[safe_money_sum(F.col(name)).alias(name) for name in AMOUNTS])
        stored = f"{output}/totals/batch={batch_id}"
        merged.write.mode("overwrite").parquet(stored)
        settlement_reports(session.read.parquet(stored)).write.mode("overwrite").parquet(
            f"{output}/reports/batch={batch_id}")

    writer = (landing_stream(spark, landing, max_files_per_trigger).writeStream
              .option("checkpointLocation", checkpoint).foreachBatch(refresh))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def latest_reports(spark: SparkSession, output: str) -> DataFrame:
    """Both reports as of the last refresh."""
    reports = spark.read.parquet(f"{output}/reports")
    latest = reports.agg(F.max("batch")).first()[0]
    return reports.where(F.col("batch") == latest).drop("batch")
