"""Repairing landed tables after an outage: missing transactions and wrong fraud windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.windows import fraud_windows
from ledgerlens.plans.fraud import FRAUD_WINDOWS_SQL
from ledgerlens.schemas import (
    FRAUD_WINDOW_COLUMNS, FRAUD_WINDOWS, MESSAGE_REJECTS, TRANSACTION_COLUMNS, TRANSACTIONS,
)
from ledgerlens.session import ensure_utc, reliable_checkpoint, run_folder
from ledgerlens.sources.messages import accepted_transactions, dead_letters, decode_messages
from ledgerlens.sources.sinks import append_to_table, create_empty_table, read_landed
from ledgerlens.sources.tables import read_table


def repair_fraud_windows(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """The stored windows with every recomputed window in place of its stored versions.

    Windows that could not be recomputed keep their stored rows, equal rows once. Repeated stored
    rows are reduced before the join, so they don't weigh on it.
    """
    columns = list(FRAUD_WINDOW_COLUMNS)
    kept = stored.select(columns).distinct().join(
        recomputed.select("window_start"), "window_start", "left_anti")
    return kept.select(columns).unionByName(recomputed.select(columns))


FRAUD_WINDOWS_BACKFILL_SQL = f"""
WITH fresh AS ({FRAUD_WINDOWS_SQL})
SELECT * FROM fresh
UNION ALL
SELECT DISTINCT {", ".join(FRAUD_WINDOW_COLUMNS)} FROM fraud_windows
WHERE window_start NOT IN (SELECT window_start FROM fresh)
"""


def replay_messages(decoded: DataFrame, transactions_path: str, dead_letter_path: str) -> None:
    """Append to the landed tables what they lack of the decoded messages.

    A transaction is missing when no landed row equals it in all columns; copies of it are added once.
    Rejected messages are added as often as the dead-letter table lacks them. Replaying the same
    messages again adds nothing. Only the time span of the messages is read from the landed table.
    """
    spark = decoded.sparkSession
    decoded = reliable_checkpoint(decoded)
    accepted = accepted_transactions(decoded).distinct()
    first, last = accepted.agg(F.min(F.unix_micros("timestamp")),
                               F.max(F.unix_micros("timestamp"))).first()
    landed = read_landed(spark, transactions_path, TRANSACTIONS).where(
        F.col("timestamp").between(F.timestamp_micros(F.lit(first).cast("long")),
                                   F.timestamp_micros(F.lit(last).cast("long"))))
    append_to_table(accepted.subtract(landed.distinct()), transactions_path)
    known = read_landed(spark, dead_letter_path, MESSAGE_REJECTS)
    append_to_table(dead_letters(decoded).exceptAll(known), dead_letter_path)


def fraud_windows_backfill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the fraud window table repaired from the landed transactions, and return it."""
    ensure_utc(spark)
    recomputed = reliable_checkpoint(fraud_windows(read_table(spark, tables_dir, "transactions_raw")))
    table = run_folder(spark, "fraud_windows_backfill")
    repair_fraud_windows(read_table(spark, tables_dir, "fraud_windows"), recomputed).write.parquet(table)
    return spark.read.schema(FRAUD_WINDOWS).parquet(table)


def transaction_backfill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the captured messages into a copy of the landed transactions, and return the copy."""
    ensure_utc(spark)
    folder = run_folder(spark, "transaction_backfill")
    table = f"{folder}/transactions_raw"
    read_table(spark, tables_dir, "transactions_raw").select(*TRANSACTION_COLUMNS).write.parquet(table)
    letters = create_empty_table(spark, f"{folder}/dead_letters", MESSAGE_REJECTS)
    replay_messages(decode_messages(read_table(spark, tables_dir, "tx_messages")), table, letters)
    return read_landed(spark, table, TRANSACTIONS)
