"""Settlement history, match suggestions and unsettled transactions, against plain loops."""

import os
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from ledgerlens.plans import loads, matching
from ledgerlens.schemas import SETTLEMENT_COLUMNS, SETTLEMENTS, TRANSACTIONS
from ledgerlens.session import ensure_utc
from ledgerlens.sources.tables import read_table
from tests.compare import  rows_of

DAY = date(2026, 3, 1)


def settlement(settlement_id, transaction_id, day, status="SETTLED", amount=10, merchant="Shop"):
    return (settlement_id, transaction_id, Decimal(amount), Decimal(0), Decimal(amount), status,
            day and DAY + timedelta(days=day), "b", merchant, "VISA")


def transaction(transaction_id, day, amount=10, merchant="Shop", hour=12):
    at = None if day is None else datetime(2026, 3, 1, hour) + timedelta(days=day)
    return (transaction_id, "u", Decimal(amount), "USD", merchant, "c", "visa ", "purchase", False, at)


def test_history_by_hand(spark):
    stored = spark.createDataFrame(
        [settlement("a", "t", 1, "HELD"), settlement("a", "t", 1, "SETTLED"), settlement("a", "t", 3),
         settlement("b", "t", 2, None), settlement("b", "t", 2, None), settlement("b", "t", 4, None),
         settlement("c", "t", None)], SETTLEMENTS)
    lines = spark.createDataFrame(
        [(*settlement("a", "t", 5, "REVERSED"), "f1", 9), (*settlement("a", "t", 5, "HELD"), "f2", 1),
         (*settlement("b", "t", 4, "HELD"), "f1", 2)],
        SETTLEMENTS.simpleString()[7:-1].replace(",", ", ").replace("(18, 2)", "(18,2)")
        + ", file_name: string, line_number: long")
    found = matching.settlement_history(stored, lines).collect()
    day = {n: DAY + timedelta(days=n) for n in range(9)}
    assert sorted(map(tuple, found), key=str) == sorted(
        [("a", "SETTLED", day[1], day[5]), ("a", "HELD", day[5], None),
         ("b", None, day[2], day[4]), ("b", "HELD", day[4], None)], key=str)


def test_history_covers_every_dated_settlement(spark, odd):
    history = matching.settlement_history_job(spark, odd).collect()
    rows = loads.settlement_load_job(spark, odd).union(
        read_table(spark, odd, "settlements_daily").select(*SETTLEMENT_COLUMNS))
    dates = defaultdict(set)
    for row in rows.where("settlement_date is not null").collect():
        dates[row.settlement_id].add(row.settlement_date)
    assert {row.settlement_id for row in history} == set(dates)
    by_id = defaultdict(list)
    for row in sorted(history, key=lambda row: row.valid_from):
        by_id[row.settlement_id].append(row)
    for settlement_id, periods in by_id.items():
        assert periods[0].valid_from == min(dates[settlement_id])
        assert [p.valid_to for p in periods] == [p.valid_from for p in periods[1:]] + [None]
        assert all(a.settlement_status != b.settlement_status for a, b in zip(periods, periods[1:]))


@pytest.mark.parametrize("made_up", [True, False])
def test_suggestions_match_every_pair(spark, odd, made_up):
    ensure_utc(spark)
    if made_up:
        s = spark.createDataFrame(
            [settlement("a", "x1", 3), settlement("a", "x1", 3), settlement("a", "x2", 4),
             settlement("b", "x3", 3, amount=20), settlement("c", "x4", 3, amount=20),
             settlement("d", "x5", 3, amount=30), settlement("e", "x6", 9, amount=40),
             settlement("f", "t9", 3, amount=50), settlement("g", "x7", 8, "HELD"),
             settlement("h", "x8", 2, amount=60, merchant=None)], SETTLEMENTS)
        tx = spark.createDataFrame(
            [transaction("t1", 0, merchant=" SHOP"), transaction("t1", 2), transaction("t2", 0, 20),
             transaction("t3", 1, 30), transaction("t4", 2, 30), transaction("t5", 1, 40),
             transaction("t9", 1, 50), transaction(None, 1, 40), transaction("t7", None, 40),
             transaction("t8", 1, 60, merchant=None)], TRANSACTIONS)
    else:
        s, tx = (read_table(spark, odd, name) for name in ("settlements_daily", "transactions_raw"))
        s = s.select(*SETTLEMENT_COLUMNS)
    found = matching.settlement_match_suggestions(s, tx).collect()
    settled, streamed = s.collect(), tx.collect()
    known, named = {row.transaction_id for row in streamed}, {row.transaction_id for row in settled}

    def plain(text):
        return text.strip().lower()

    def fits(row, t):
        if None in (row.settled_amount, row.merchant_name, row.card_type, row.settlement_date, t.amount,
                    t.merchant_name, t.card_type, t.timestamp):
            return False
        return (row.settled_amount == t.amount and plain(row.merchant_name) == plain(t.merchant_name)
                and plain(row.card_type) == plain(t.card_type)
                and 0 <= (row.settlement_date - t.timestamp.date()).days <= 7)

    free = [t for t in streamed if t.transaction_id is not None and t.transaction_id not in named]
    rows = {row for row in settled if row.settlement_status == "SETTLED" and row.transaction_id not in known}
    candidates = {row: {t.transaction_id for t in free if fits(row, t)} for row in rows}
    users = defaultdict(set)
    for row, ids in candidates.items():
        for i in ids:
            users[i].add(row.settlement_id)
    expected = [(*row, len(ids), next(iter(ids)) if len(ids) == 1 and len(users[min(ids)]) == 1 else None)
                for row, ids in candidates.items()]
    assert Counter(map(tuple, found)) == Counter(expected)
    assert not made_up or sum(row[-1] is not None for row in expected) == 2


def test_suggestions_count_days_without_repeating_transactions(spark):
    """One id on days 1 and 6 fits days 1 to 13 once each; another fits days 11 to 18."""
    ensure_utc(spark)
    wanted = [day for day in range(-20, 40) if day]
    s = spark.createDataFrame([settlement("a", f"x{day}", day) for day in wanted], SETTLEMENTS)
    tx = spark.createDataFrame([transaction("t1", 1), transaction("t1", 6), transaction("t1", 6, hour=9),
                                transaction("t2", 11)], TRANSACTIONS)
    found = matching.settlement_match_suggestions(s, tx)
    days = {(row.settlement_date - DAY).days: (row.candidates, row.suggested_transaction_id)
            for row in found.collect()}
    assert days == {day: (fits := (1 <= day <= 13) + (11 <= day <= 18),
                          ("t1" if day < 11 else "t2") if fits == 1 else None) for day in wanted}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    generators = [line for line in plan.splitlines() if "Generate " in line]
    assert generators and not any("timestamp" in line for line in generators)


def test_suggestions_look_for_unknown_transactions_once(spark):
    """What is left to run doesn't go through the settled rows again, copies and null names included."""
    ensure_utc(spark)
    s = spark.createDataFrame([settlement("a", "x1", 1), settlement("a", "x1", 1), settlement("b", "t2", 1),
                               settlement("c", "x2", 1, merchant=None)], SETTLEMENTS)
    tx = spark.createDataFrame([transaction("t1", 1), transaction("t2", 1), transaction(None, 1)], TRANSACTIONS)
    found = matching.settlement_match_suggestions(s, tx)
    assert sorted((row.settlement_id, row.candidates, row.suggested_transaction_id)
                  for row in found.collect()) == [("a", 1, "t1"), ("c", 0, None)]
    assert "= SETTLED" not in found._jdf.queryExecution().optimizedPlan().toString()
