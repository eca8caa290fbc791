"""Stored daily summaries and daily top merchants, against plain loops and reference SQL."""

from collections import Counter
from datetime import timedelta

import pytest

from ledgerlens.plans import activity
from ledgerlens.session import ensure_utc
from ledgerlens.sources.tables import read_table
from tests.compare import assert_same, duck, rows_of


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_top_merchants_match_reference_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    rows = assert_same(activity.daily_top_merchants_job(spark, tables), duck(tables),
                       activity.DAILY_TOP_MERCHANTS_SQL)
    assert rows and len({row[:2] for row in rows}) == len(rows)


def test_trailing_activity_matches_a_plain_loop(spark, odd, tmp_path):
    ensure_utc(spark)
    tx = read_table(spark, odd, "transactions_raw")
    days = {}
    for row in tx.where("timestamp is not null").collect():
        days.setdefault(row.timestamp.date(), []).append(row)
    expected = {}
    for end in days:
        for length in activity.PERIODS:
            rows = [row for back in range(length) for row in days.get(end - timedelta(days=back), ())]
            amounts = [row.amount for row in rows if row.amount is not None]
            expected[end, length] = (
                len(rows), sum(amounts) if amounts else None, sum(row.is_flagged is True for row in rows),
                len({row.user_id for row in rows} - {None}),
                len({row.merchant_name for row in rows} - {None}))
    table = str(tmp_path / "days")
    half = sorted(days)[len(days) // 2]
    activity.store_daily_summaries(tx, table)
    activity.store_daily_summaries(tx.where(f"timestamp >= '{half}'"), table)  # those days once more
    found = activity.trailing_activity(spark.read.schema(activity.SUMMARIES).parquet(table)).collect()
    assert len(found) == len(expected)
    for row in found:
        want = expected[row.period_end, row.days]
        assert (row.transactions, row.volume, row.flagged) == want[:3]
        assert row.users == pytest.approx(want[3], rel=0.05)
        assert row.merchants == pytest.approx(want[4], rel=0.05)
    assert Counter(rows_of(activity.trailing_activity_job(spark, odd))) == Counter(
        tuple(row) for row in rows_of(activity.trailing_activity(
            spark.read.schema(activity.SUMMARIES).parquet(table))))
    activity.store_daily_summaries(tx.where("false"), str(tmp_path / "none"))
    none = spark.read.schema(activity.SUMMARIES).parquet(str(tmp_path / "none"))
    assert activity.trailing_activity(none).count() == 0
