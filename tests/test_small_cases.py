"""Hand-worked cases on rows made up for the test: streams, large sums, and odd input."""

import os
import time
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens.functions.rounding import exact_percent
from ledgerlens.functions.sketches import approx_distinct
from ledgerlens.functions.text import js_trim
from ledgerlens.plans.audit import payment_audit
from ledgerlens.plans.fraud import three_way_report
from ledgerlens.plans.loads import CSV_HEADER, export_settlements_csv
from ledgerlens.schemas import (
    FRAUD_WINDOWS, SETTLEMENTS, TRANSACTIONS,
)
from ledgerlens.sources.messages import decode_messages
from ledgerlens.sources.settlement_files import parse_settlement_lines

NOON = datetime(2026, 3, 1, 12)


def transactions(spark, *minutes):
    rows = [(f"t{m}", "u", Decimal(10), "USD", "Shop", "c", "VISA", "purchase", m == 1,
             NOON + timedelta(minutes=m)) for m in minutes]
    return spark.createDataFrame(rows, TRANSACTIONS)


def window(spark, minute, total, **other):
    row = dict(window_start=NOON + timedelta(minutes=minute), total_transactions=total,
               window_end=NOON + timedelta(minutes=minute + 5), total_volume=Decimal(1),
               flagged_transactions=0, flagged_volume=Decimal(0), fraud_rate_pct=0.0,
               risk_level="NORMAL", top_merchant="Shop", top_card_type="VISA") | other
    return spark.createDataFrame([tuple(row[name] for name in FRAUD_WINDOWS.names)], FRAUD_WINDOWS)


def test_percentages_of_any_size(spark):
    pairs = [("2000000000000000000.00", "1000000000000000000.00"), ("8.00", "0.01"),
             ("-3.00", "0.10"), ("0.00", "1.00"), (None, "1.00"), ("800.00", "1.00")]
    rows = spark.createDataFrame([tuple(x and Decimal(x) for x in pair) for pair in pairs],
                                 "den decimal(28,2), num decimal(28,2)")
    found = [r[0] for r in rows.select(exact_percent(F.col("num"), F.col("den"), 2)).collect()]
    assert found == [Decimal("50.00"), Decimal("0.13"), Decimal("-3.33"), None, None, Decimal("0.13")]


def test_empty_strings_are_a_value(spark):
    rows = spark.createDataFrame([("",), ("a",), ("b",), (None,)], "v string")
    assert round(rows.select(approx_distinct("v")).first()[0]) == 3


def test_amounts_are_rounded_once(spark):
    """Each field with its cents by exact arithmetic on the number's text."""
    fields = {"0.0049999999999999999999": "0.00", "0.005": "0.01", "-0.00500": "-0.01", "1.994999e2": "199.50",
              "4999e-6": "0.00", "5e-3": "0.01", "-5000000000000000000000001e-27": "-0.01",
              "12345678901234.5e+1": "123456789012345.00", ".5e1": "5.00", "1e400": None, "1e17": None,
              "7.": "7.00", "1e-999999999999": "0.00", "12.5abc": "12.50", "000000000000000000000000001.1": "1.10"}
    lines = spark.createDataFrame([(n, f"s,t,{field},0,0,SETTLED,2026-03-01,b,m,c")
                                   for n, field in enumerate(fields)], "n int, line string")
    found = parse_settlement_lines(lines).orderBy("n").select("settled_amount").collect()
    assert [row[0] for row in found] == [cents and Decimal(cents) for cents in fields.values()]


def test_settlement_dates_are_real_dates_of_the_right_shape(spark):
    dates = {"2026-03-01": "2026-03-01", "2026-3-1": "2026-03-01", " \t2026-03-01 \r": "2026-03-01",
             "0000-01-01": "0000-01-01", "2026-02-30": None, "2026-13-01": None, "2026-03-01 12:00": None,
             "26-03-01": None, "+2026-03-01": None, "": None}
    lines = spark.createDataFrame([(n, f"s,t,1,0,0,SETTLED,{date},b,m,c") for n, date in enumerate(dates)]
                                  + [(len(dates), None)], "n int, line string")
    found = parse_settlement_lines(lines).orderBy("n").select(
        F.col("settlement_date").cast("string"), "reject_reason").collect()
    assert [tuple(row) for row in found] == [
        (date, None if date else "bad_date") for date in dates.values()] + [(None, "bad_date")]


def test_messages_with_missing_null_and_wrong_fields(spark):
    """The payloads are made up for the test."""
    stamp = '"timestamp":"2026-03-01 12:00:00 UTC"'
    reasons = {f"{{{stamp}}}": None, f'{{{stamp},"amount":null,"user_id":null}}': None,
               f'{{{stamp},"amount":"7"}}': "bad_json", f'{{{stamp},"user_id":7}}': "bad_json",
               f'{{{stamp},"card_type":["a"]}}': "bad_json", "{}": "bad_timestamp", "null": "bad_json",
               f"{{{stamp}}} {{}}": "bad_json", f"{{{stamp}}}]": "bad_json",
               f'null,"k":{{{stamp}}}': "bad_json", f'{{"Amount":"7",{stamp}}}': None}
    messages = spark.createDataFrame([(n, bytearray(text.encode())) for n, text in enumerate(reasons)],
                                     "n int, data binary")
    found = decode_messages(messages).orderBy("n").select("reject_reason").collect()
    assert [row[0] for row in found] == list(reasons.values())


def test_long_runs_of_spaces_are_trimmed_in_linear_time(spark):
    inner = "a" + " " * 1_000_000 + "b"
    rows = spark.createDataFrame([(f"\t \u00a0{inner} \r",), (" " * 1000,), ("",)], "s string")
    started = time.monotonic()
    assert [row[0] for row in rows.select(js_trim(F.col("s"))).collect()] == [inner, "", ""]
    assert time.monotonic() - started < 20


def test_csv_header_comes_first_even_without_rows(spark, tmp_path):
    none = spark.createDataFrame([], SETTLEMENTS)
    for n, rows in enumerate([none, none.unionAll(spark.createDataFrame(
            [tuple([None] * len(SETTLEMENTS))] * 3, SETTLEMENTS)).repartition(3)]):
        folder = export_settlements_csv(rows, str(tmp_path / f"csv{n}"), str(tmp_path / f"lines{n}"))
        lines = [r.value for r in spark.read.text(folder).collect()]
        assert lines[0] == CSV_HEADER and len(lines) == 1 + 3 * n


def test_audit_compares_window_by_window(spark):
    """Windows of 1 and 3 against 2 and 2 transactions have the same total but are both wrong."""
    stored = window(spark, 0, 1).unionAll(window(spark, 5, 3))
    checks = payment_audit(transactions(spark, 0, 1, 5, 6), spark.createDataFrame([], SETTLEMENTS),
                           stored)
    found = {row.check_name: row.violations for row in checks.collect()}
    assert found["window_totals_cover_transactions"] == 2


def test_three_way_report_by_hand(spark):
    """Two equal stored windows and three transactions in range multiply the day's figures by 6."""
    day = dict(settlement_date=NOON.date(), net_amount=Decimal(9), fee_amount=Decimal(1))
    settled = spark.createDataFrame(
        [tuple((day | {"settlement_status": status}).get(name) for name in SETTLEMENTS.names)
         for status in ("SETTLED", "HELD")], SETTLEMENTS)
    stored = window(spark, 0, 2).unionAll(window(spark, 0, 2)).unionAll(window(spark, 60, 1))
    found = three_way_report(stored, settled, transactions(spark, 0, 2, 5, 6)).collect()
    assert [(r.window_start, r.settled_count, r.settled_net_revenue, r.total_fees_paid, r.reversals,
             r.held_count) for r in found] == [
        (NOON + timedelta(minutes=60), 2, 18, 2, 0, 1), (NOON, 12, 108, 12, 0, 6)]
