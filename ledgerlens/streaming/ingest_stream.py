"""Continuous transaction ingest: accepted rows and dead letters from the message stream.

Each row is judged on its own, with no watermark, so late messages are kept. The two outputs are
two streaming queries over the same source, each with its own checkpoint, so each output is
exactly once on its own and a restart of either resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions.timestamps import utc_date
from ledgerlens.schemas import MESSAGE_REJECTS, TRANSACTIONS, TRANSACTIONS_BY_DATE
from ledgerlens.session import ensure_utc, run_folder
from ledgerlens.sources.messages import accepted_transactions, dead_letters, decode_messages
from ledgerlens.sources.sinks import (
    create_empty_table, start_batch_writer, start_date_writer,
)
from ledgerlens.sources.tables import stream_table


def start_ingest_streams(messages: DataFrame, transactions_path: str, dead_letter_path: str,
                         checkpoint_root: str, available_now: bool = True
                         ) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the accepted-row and dead-letter queries; both target tables must exist."""
    decoded = decode_messages(messages)
    return (start_batch_writer(accepted_transactions(decoded), transactions_path,
                               f"{checkpoint_root}/accepted", available_now),
            start_batch_writer(dead_letters(decoded), dead_letter_path,
                               f"{checkpoint_root}/dead_letters", available_now))


def run_ingest(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None
               ) -> tuple[str, str]:
    """Ingest the captured message table as a stream; returns the two output table paths."""
    ensure_utc(spark)
    folder = run_folder(spark, "transaction_ingest_stream")
    tx_path = create_empty_table(spark, folder + "/transactions_raw", TRANSACTIONS)
    dl_path = create_empty_table(spark, folder + "/dead_letters", MESSAGE_REJECTS)
    source = stream_table(spark, tables_dir, "tx_messages", max_files_per_trigger)
    for query in start_ingest_streams(source, tx_path, dl_path, folder + "/checkpoints"):
        query.awaitTermination()
    return tx_path, dl_path


def transaction_ingest_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the streaming ingest over the captured messages and return the landed rows."""
    tx_path, _ = run_ingest(spark, tables_dir)
    return spark.read.parquet(tx_path)


def start_date_streams(messages: DataFrame, transactions_path: str, dead_letter_path: str,
                       checkpoint_root: str, available_now: bool = True
                       ) -> tuple[StreamingQuery, StreamingQuery]:
    """Like ``start_ingest_streams``, into a transactions table that has a folder per event date."""
    decoded = decode_messages(messages)
    accepted = accepted_transactions(decoded).withColumn("event_date", utc_date(F.col("timestamp")))
    return (start_date_writer(accepted, transactions_path, f"{checkpoint_root}/accepted",
                              available_now=available_now),
            start_batch_writer(dead_letters(decoded), dead_letter_path,
                               f"{checkpoint_root}/dead_letters", available_now))


def create_date_table(spark: SparkSession, path: str) -> str:
    """Create the empty transactions table that ``start_date_streams`` appends to."""
    (spark.createDataFrame([], TRANSACTIONS_BY_DATE).withColumn("load", F.lit(""))
     .write.partitionBy("event_date", "load").parquet(path))
    return path


def read_by_date(spark: SparkSession, path: str) -> DataFrame:
    """The landed transactions; a filter on ``event_date`` reads only the folders of those days."""
    return spark.read.schema(TRANSACTIONS_BY_DATE).parquet(path).select(*TRANSACTIONS_BY_DATE.names)


def landed_transactions_by_date_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the streaming ingest into a table by event date and return the landed rows."""
    ensure_utc(spark)
    folder = run_folder(spark, "landed_transactions_by_date")
    table = create_date_table(spark, f"{folder}/transactions")
    letters = create_empty_table(spark, f"{folder}/dead_letters", MESSAGE_REJECTS)
    for query in start_date_streams(stream_table(spark, tables_dir, "tx_messages"), table, letters,
                                    f"{folder}/checkpoints"):
        query.awaitTermination()
    return read_by_date(spark, table)
