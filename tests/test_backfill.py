"""Repairs, late transactions, landing by date, and the report from raw input."""

from collections import Counter
from datetime import timedelta

import duckdb
import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import backfill, fraud, ingest, loads, platform
from ledgerlens.schemas import MESSAGES
from ledgerlens.sources.tables import ANY_AGE, read_table
from ledgerlens.streaming import late_stream, revised_windows
from tests.compare import assert_same, duck, rows_of

FOLDERS = pytest.mark.parametrize("folder", ["sf001", "odd"])


def message_files(spark, tables, source, parts=3):
    """Writes the messages in publish order as several files, and yields after each."""
    rows = read_table(spark, tables, "tx_messages").orderBy("publish_time", "message_id").collect()
    size = -(-len(rows) // parts)
    for start in range(0, len(rows), size):
        (spark.createDataFrame(rows[start:start + size], MESSAGES).coalesce(1)
         .write.mode("append").parquet(source))
        yield spark.readStream.schema(MESSAGES).option("maxFileAge", ANY_AGE).parquet(source)


@FOLDERS
def test_repaired_windows_match_reference_sql_and_stay(spark, request, folder):
    tables = request.getfixturevalue(folder)
    repaired = backfill.fraud_windows_backfill_job(spark, tables)
    rows = assert_same(repaired, duck(tables), backfill.FRAUD_WINDOWS_BACKFILL_SQL)
    assert len(rows) == len(set(rows))
    again = backfill.repair_fraud_windows(repaired, fraud.fraud_windows_job(spark, tables))
    assert Counter(rows_of(again)) == Counter(rows)


@FOLDERS
def test_late_transactions_do_not_depend_on_the_batches(spark, request, folder, tmp_path):
    tables = request.getfixturevalue(folder)
    whole = Counter(rows_of(late_stream.fraud_windows_late_rows_job(spark, tables)))
    out = str(tmp_path / "out")
    for stream in message_files(spark, tables, str(tmp_path / "source")):
        late_stream.start_late_message_stream(stream, out, str(tmp_path / "ck")).awaitTermination()
    assert Counter(rows_of(late_stream.late_transactions(spark, out))) == whole
    late = ingest.late_messages_job(spark, tables).select("message_id", "window_start")
    assert Counter(r[:2] for r in whole.elements()) == Counter(rows_of(late))


def test_revised_windows_agree_with_late_rows_and_do_not_depend_on_the_batches(spark, odd, tmp_path):
    whole = revised_windows.fraud_windows_revised_job(spark, odd).collect()
    out = str(tmp_path / "out")
    for stream in message_files(spark, odd, str(tmp_path / "source")):
        revised_windows.start_revised_windows_stream(stream, out, str(tmp_path / "ck")).awaitTermination()
    windows = revised_windows.current_windows(spark, out)
    assert Counter(rows_of(windows)) == Counter(rows_of(spark.createDataFrame(whole, windows.schema)))
    accepted = ingest.transaction_ingest_job(spark, odd)
    greatest = accepted.agg(F.max("timestamp")).first()[0]
    closed = ingest.fraud_windows_from_messages_job(spark, odd).where(
        F.col("window_end") <= greatest - timedelta(minutes=1))
    names = [name for name in windows.columns if name not in ("late_transactions", "first_risk_level")]
    assert Counter(rows_of(windows.select(names))) == Counter(rows_of(closed))
    late = late_stream.late_transactions(spark, out)
    assert sum(row.late_transactions for row in whole) == late.count() > 0
    punctual = accepted.exceptAll(late.select(accepted.columns))
    first = {row.window_start: row.risk_level for row in fraud.fraud_windows(punctual).collect()}
    assert all(row.first_risk_level == first.get(row.window_start) for row in whole)


@FOLDERS
def test_report_from_raw_equals_the_report_over_the_loaded_tables(spark, request, folder, tmp_path):
    tables = request.getfixturevalue(folder)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name, job in {"transactions_raw": ingest.transaction_ingest_job,
                      "fraud_windows": ingest.fraud_windows_from_messages_job,
                      "settlements_daily": loads.settlement_load_job}.items():
        job(spark, tables).coalesce(1).write.parquet(str(tmp_path / name))
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{tmp_path}/{name}/*.parquet'")
    assert_same(platform.three_way_report_from_raw_job(spark, tables), con,
                fraud.THREE_WAY_REPORT_SQL, ordered=True)
