"""Approximate aggregates checked against exact answers, and the streaming jobs checked against
their batch counterparts, including a stop and restart from saved progress."""

import math
from collections import defaultdict

import pytest
from ledgerlens.plans import transactions as tr
from ledgerlens.schemas import  TABLE_SCHEMAS
from ledgerlens.sources.tables import read_table
from ledgerlens.streaming import fraud_stream as fs
from ledgerlens.streaming import totals_stream as ts
from tests.compare import Counter as RowCounter
from tests.compare import duck, duck_rows, norm, rows_of


def _within(estimate, exact, tolerance=0.05):
    return abs(estimate - exact) <= tolerance * exact


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_distinct_users_per_window_within_five_percent(spark, request, folder):
    tables = request.getfixturevalue(folder)
    want = {norm(r[0]): (r[1], r[2]) for r in duck(tables).execute("""
        SELECT time_bucket(INTERVAL 5 MINUTE, "timestamp") AS ws, COUNT(*), COUNT(DISTINCT user_id)
        FROM transactions_raw WHERE "timestamp" IS NOT NULL GROUP BY ALL""").fetchall()}
    got = tr.distinct_users_per_window_approx_job(spark, tables).collect()
    assert len(got) == len(want)
    for r in got:
        n, users = want[norm(r.window_start)]
        assert (r.window_end - r.window_start).total_seconds() == 300
        assert r.transactions == n
        assert _within(r.users, users)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_amount_percentiles_land_within_one_percent_of_rank(spark, request, folder):
    tables = request.getfixturevalue(folder)
    groups = defaultdict(list)
    for r in read_table(spark, tables, "transactions_raw").select("card_type", "amount").collect():
        if r.amount is not None:
            groups[r.card_type].append(r.amount)
    got = tr.amount_percentiles_by_card_approx_job(spark, tables).collect()
    assert {r.card_type for r in got} == set(groups)
    for r in got:
        amounts = sorted(groups[r.card_type])
        n = len(amounts)
        assert r.amounts == n
        assert r.p50 <= r.p90 <= r.p99
        for p, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            rank = math.ceil(p * n)
            ranks = [i + 1 for i, a in enumerate(amounts) if a == value]
            assert ranks, f"{value} is not an amount of {r.card_type}"
            gap = 0 if ranks[0] <= rank <= ranks[-1] else min(abs(ranks[0] - rank),
                                                              abs(ranks[-1] - rank))
            assert gap <= 0.01 * n


def _split_by_publish_time(spark, tables, name, order_col, parts, folder):
    """Write the table as ``parts`` files, each a consecutive range of ``order_col``."""
    (read_table(spark, tables, name).repartitionByRange(parts, order_col)
        .sortWithinPartitions(order_col).write.parquet(folder))
    return sorted(f for f in _list(spark, folder) if f.endswith(".parquet"))


def _list(spark, folder):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs_ = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().toString() for s in fs_.listStatus(path)]


def _copy_files(spark, files, target):
    """Move whole part files into the stream's source folder, as an upstream writer would."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for f in files:
        src = jvm.org.apache.hadoop.fs.Path(f)
        dst = jvm.org.apache.hadoop.fs.Path(f"{target}/{src.getName()}")
        jvm.org.apache.hadoop.fs.FileUtil.copy(src.getFileSystem(conf), src,
                                               dst.getFileSystem(conf), dst, False, conf)


def _messages_in_two_arrivals(spark, tables, tmp_path, name):
    staged = _split_by_publish_time(spark, tables, name,
                                    "publish_time" if name == "tx_messages" else "timestamp",
                                    4, str(tmp_path / "staged"))
    source = str(tmp_path / "source")
    spark.sparkContext._jvm.org.apache.hadoop.fs.FileSystem.getLocal(
        spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(
        spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source))
    return staged, source


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_totals_stream_survives_restart(spark, request, tmp_path, folder):
    tables = request.getfixturevalue(folder)
    staged, source = _messages_in_two_arrivals(spark, tables, tmp_path, "transactions_raw")
    out, ck = str(tmp_path / "totals"), str(tmp_path / "ck")
    for arrival in (staged[:2], staged[2:]):
        _copy_files(spark, arrival, source)
        stream = (spark.readStream.schema(TABLE_SCHEMAS["transactions_raw"])
                  .option("maxFilesPerTrigger", 1).parquet(source))
        ts.start_totals_stream(stream, out, ck).awaitTermination()
    got = ts.latest_totals(spark, out).collect()
    assert len(got) == 1
    row = got[0]
    want = duck(tables).execute("""
        SELECT COUNT(*), CAST(SUM(amount) AS DECIMAL(28,2)), COUNT(*) FILTER (WHERE is_flagged),
               COUNT(DISTINCT merchant_name), COUNT(DISTINCT card_type)
        FROM transactions_raw""").fetchone()
    assert (row.total_transactions, row.total_volume, row.flagged_transactions) == want[:3]
    assert _within(row.merchants, want[3]) and _within(row.card_types, want[4])


def test_fraud_windows_stream_job_matches_sql(spark, sf001):
    assert (RowCounter(rows_of(fs.fraud_windows_stream_job(spark, sf001)))
            == RowCounter(duck_rows(duck(sf001), fs.FRAUD_WINDOWS_STREAM_SQL)))
