"""The whole platform in one run, from raw messages and settlement files to the three-way report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators.windows import fraud_windows
from ledgerlens.plans.fraud import three_way_report
from ledgerlens.plans.ingest import land_captured_messages
from ledgerlens.plans.loads import load_settlements
from ledgerlens.schemas import FRAUD_WINDOWS, SETTLEMENTS, TRANSACTIONS
from ledgerlens.session import run_folder
from ledgerlens.sources.sinks import append_to_table, create_empty_table, read_landed
from ledgerlens.sources.tables import read_table


def three_way_report_from_raw_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land transactions, fraud windows and settlements as tables, then report their three-way join.

    Rejected messages and settlement lines are written beside the tables, with their reasons.
    """
    landed = land_captured_messages(spark, tables_dir, "three_way_report_from_raw")
    transactions = read_landed(spark, landed, TRANSACTIONS)
    folder = run_folder(spark, "three_way_report_from_raw")
    windows = create_empty_table(spark, f"{folder}/fraud_windows", FRAUD_WINDOWS)
    append_to_table(fraud_windows(transactions), windows)
    load_settlements(read_table(spark, tables_dir, "settlement_lines"),
                     f"{folder}/settlements", f"{folder}/rejects")
    return three_way_report(read_landed(spark, windows, FRAUD_WINDOWS),
                            read_landed(spark, f"{folder}/settlements", SETTLEMENTS), transactions)
