"""Headline stream totals kept up to date as transactions arrive.

A global streaming aggregation holds the running totals in the state store: exact row, volume and
flag counts, and HyperLogLog sketches for the distinct merchant and card-network counts (exact
distinct counts are not available on a stream and would need state growing with the values).
After each micro-batch the one-row result is written to a folder named by the batch id; a replayed
batch overwrites its own folder, so the output is idempotent, and the latest batch holds the
current totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions.rounding import safe_money_sum
from ledgerlens.functions.sketches import DISTINCT_LG_K, approx_distinct
from ledgerlens.session import ensure_utc, run_folder
from ledgerlens.sources.tables import stream_table

def running_totals(tx: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Totals over every row read so far (no watermark: late rows count)."""
    return tx.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        safe_money_sum(F.col("amount")).alias("total_volume"),
        F.count_if(F.coalesce("is_flagged", F.lit(False))).alias("flagged_transactions"),
        approx_distinct("merchant_name", lg_k).alias("merchants"),
        approx_distinct("card_type", lg_k).alias("card_types"))


def start_totals_stream(tx_stream: DataFrame, output: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch={batch_id}")

    writer = (running_totals(tx_stream).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint).foreachBatch(write_batch))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def latest_totals(spark: SparkSession, output: str) -> DataFrame:
    """The totals written by the most recent micro-batch."""
    batches = spark.read.parquet(output)
    last = batches.agg(F.max("batch").alias("batch"))
    return batches.join(last, "batch").drop("batch")


def transaction_totals_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    folder = run_folder(spark, "transaction_totals_stream")
    query = start_totals_stream(stream_table(spark, tables_dir, "transactions_raw"),
                                folder + "/totals", folder + "/checkpoint")
    query.awaitTermination()
    return latest_totals(spark, folder + "/totals")
