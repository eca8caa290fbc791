"""Fraud windows: the window summary itself and the reports and checks built on it.

The three-way report joins each stored window with its day's settlements and with the streamed
transactions in the window's closed range. Written literally, that is a range join whose row count
is windows x day settlements x transactions in range. Here each side is aggregated first
(settlements per day, transactions per range via ``closed_range_counts``) and the fan-out factor is
applied arithmetically, which gives the same figures with no nested-loop join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.rounding import binary_round, safe_money_sum
from ledgerlens.functions.timestamps import utc_date
from ledgerlens.operators.ranges import closed_range_counts, events_in_ranges
from ledgerlens.operators.windows import (
    DEFAULT_DURATION, DEFAULT_THRESHOLD, HIGH_RISK, dimension_tallies, fraud_windows, risk_level,
)
from ledgerlens.plans.sqltext import binary_round_sql
from ledgerlens.schemas import FRAUD_WINDOW_COLUMNS
from ledgerlens.session import ensure_utc
from ledgerlens.sources.tables import read_table

WINDOW_SECONDS = 300
REPORT_KEYS = ("window_start", "window_end", "total_transactions", "flagged_transactions",
               "fraud_rate_pct", "risk_level", "top_merchant")


def fraud_windows_sql(source: str = "transactions_raw", seconds: int = WINDOW_SECONDS,
                      threshold: float = DEFAULT_THRESHOLD) -> str:
    """Reference SQL for the window summary over ``source`` (a table or a parenthesised query)."""
    us = seconds * 1_000_000
    return f"""
WITH b AS (
  SELECT epoch_us("timestamp") // {us} * {us} AS ws,
         COALESCE(merchant_name, 'Unknown') AS m, COALESCE(card_type, 'Unknown') AS c,
         COALESCE(amount, 0) AS a, COALESCE(is_flagged, false) AS f
  FROM {source} src WHERE "timestamp" IS NOT NULL),
w AS (
  SELECT ws, COUNT(*) AS total, SUM(a) AS vol, COUNT(*) FILTER (WHERE f) AS flagged,
         COALESCE(SUM(a) FILTER (WHERE f), 0) AS fvol
  FROM b GROUP BY ws),
tm AS (
  SELECT ws, m FROM (
    SELECT ws, m, ROW_NUMBER() OVER (PARTITION BY ws ORDER BY COUNT(*) DESC, m) AS rn
    FROM b GROUP BY ws, m) WHERE rn = 1),
tc AS (
  SELECT ws, c FROM (
    SELECT ws, c, ROW_NUMBER() OVER (PARTITION BY ws ORDER BY SUM(a) DESC, c) AS rn
    FROM b GROUP BY ws, c) WHERE rn = 1),
r AS (
  SELECT w.*, {binary_round_sql('flagged::DOUBLE / total::DOUBLE * 100')} AS rate, tm.m, tc.c
  FROM w JOIN tm USING (ws) JOIN tc USING (ws))
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + {us}) AS window_end,
       total AS total_transactions, CAST(vol AS DECIMAL(28,2)) AS total_volume,
       flagged AS flagged_transactions, CAST(fvol AS DECIMAL(28,2)) AS flagged_volume,
       rate AS fraud_rate_pct,
       CASE WHEN rate >= {threshold} THEN 'HIGH_RISK' ELSE 'NORMAL' END AS risk_level,
       m AS top_merchant, c AS top_card_type
FROM r
"""


FRAUD_WINDOWS_SQL = fraud_windows_sql()
FRAUD_WINDOWS_HOURLY_SQL = fraud_windows_sql(seconds=3600)


def window_dimension_sql(column: str) -> str:
    return f"""
SELECT make_timestamp(epoch_us("timestamp") // 300000000 * 300000000) AS window_start,
       make_timestamp(epoch_us("timestamp") // 300000000 * 300000000 + 300000000) AS window_end,
       COALESCE({column}, 'Unknown') AS {column}, COUNT(*) AS transactions,
       CAST(SUM(COALESCE(amount, 0)) AS DECIMAL(28,2)) AS volume
FROM transactions_raw WHERE "timestamp" IS NOT NULL GROUP BY 1, 2, 3
"""


WINDOW_MERCHANT_COUNTS_SQL = window_dimension_sql("merchant_name")
WINDOW_CARD_VOLUME_SQL = window_dimension_sql("card_type")


def window_merchant_counts(tx: DataFrame, duration: str = DEFAULT_DURATION) -> DataFrame:
    """Rows and volume per window and merchant, the tallies behind the top-merchant choice."""
    return dimension_tallies(tx, "merchant_name", duration)


def window_card_volume(tx: DataFrame, duration: str = DEFAULT_DURATION) -> DataFrame:
    """Rows and volume per window and card network, the tallies behind the top-card choice."""
    return dimension_tallies(tx, "card_type", duration)


def fraud_window_consistency(fw: DataFrame, window_seconds: int = WINDOW_SECONDS,
                             threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Internal consistency checks of the stored fraud window table, one row per check."""
    length_us = window_seconds * 1_000_000
    start_us = F.unix_micros("window_start")
    recomputed = binary_round(F.try_divide(F.col("flagged_transactions").cast("double"),
                                           F.col("total_transactions").cast("double"))
                              * F.lit(100.0), 2)
    agg = fw.agg(
        F.count_if(~F.coalesce(F.unix_micros("window_end") - start_us == F.lit(length_us),
                               F.lit(False))).alias("window_length"),
        F.count_if(~F.coalesce(F.pmod(start_us, F.lit(length_us)) == 0, F.lit(False)))
        .alias("window_aligned"),
        F.count_if((F.col("flagged_transactions") > F.col("total_transactions"))
                   | (F.col("flagged_volume") > F.col("total_volume"))).alias("flagged_within_total"),
        F.count_if(~F.coalesce(F.col("fraud_rate_pct") == recomputed, F.lit(False)))
        .alias("rate_matches"),
        F.count_if(~F.coalesce(F.col("risk_level") == risk_level(F.col("fraud_rate_pct"), threshold),
                               F.lit(False))).alias("risk_matches"),
        (F.count(F.lit(1)) - F.count_distinct("window_start")).alias("one_row_per_window"))
    checks = ["window_length", "window_aligned", "flagged_within_total", "rate_matches",
              "risk_matches", "one_row_per_window"]
    return (agg.unpivot([], checks, "check_name", "violations")
               .select("check_name", F.col("violations").cast("long").alias("violations"),
                       (F.col("violations") == 0).alias("passed")))


FRAUD_WINDOW_CONSISTENCY_SQL = f"""
WITH c AS (
  SELECT
    COUNT(*) FILTER (WHERE window_end IS NULL OR window_start IS NULL
                     OR epoch_us(window_end) - epoch_us(window_start) <> 300000000) AS window_length,
    COUNT(*) FILTER (WHERE window_start IS NULL OR epoch_us(window_start) % 300000000 <> 0)
      AS window_aligned,
    COUNT(*) FILTER (WHERE flagged_transactions > total_transactions
                     OR flagged_volume > total_volume) AS flagged_within_total,
    COUNT(*) FILTER (WHERE total_transactions = 0 OR fraud_rate_pct IS NULL OR fraud_rate_pct <>
        {binary_round_sql('flagged_transactions::DOUBLE / total_transactions::DOUBLE * 100')})
      AS rate_matches,
    COUNT(*) FILTER (WHERE risk_level IS NULL OR fraud_rate_pct IS NULL OR risk_level <>
        CASE WHEN fraud_rate_pct >= 10.0 THEN 'HIGH_RISK' ELSE 'NORMAL' END) AS risk_matches,
    COUNT(*) - COUNT(DISTINCT window_start) AS one_row_per_window
  FROM fraud_windows)
SELECT check_name, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed
FROM c UNPIVOT (violations FOR check_name IN (window_length, window_aligned,
  flagged_within_total, rate_matches, risk_matches, one_row_per_window))
"""


def fraud_windows_recheck(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Stored windows against windows recomputed from the landed transactions, per window start."""
    versions = stored.groupBy(*FRAUD_WINDOW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    fresh = recomputed.select(*[F.col(c).alias("r_" + c) for c in FRAUD_WINDOW_COLUMNS])
    joined = versions.join(fresh, versions["window_start"] == fresh["r_window_start"], "full")
    same = F.lit(True)
    for c in FRAUD_WINDOW_COLUMNS:
        same = same & F.col(c).eqNullSafe(F.col("r_" + c))
    return (joined.groupBy(F.coalesce("window_start", "r_window_start").alias("window_start"))
                  .agg(F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("stored_rows"),
                       F.max("r_total_transactions").alias("recomputed_transactions"),
                       F.coalesce(F.sum(F.when(same, F.col("copies"))), F.lit(0)).cast("long")
                       .alias("matching_rows")))


FRAUD_WINDOWS_RECHECK_SQL = f"""
WITH r AS ({FRAUD_WINDOWS_SQL}),
s AS (SELECT window_start, COUNT(*) AS stored_rows FROM fraud_windows GROUP BY window_start),
m AS (
  SELECT f.window_start, COUNT(*) AS matching_rows
  FROM fraud_windows f JOIN r ON f.window_start = r.window_start
   AND f.window_end = r.window_end AND f.total_transactions = r.total_transactions
   AND f.total_volume = r.total_volume AND f.flagged_transactions = r.flagged_transactions
   AND f.flagged_volume = r.flagged_volume AND f.fraud_rate_pct = r.fraud_rate_pct
   AND f.risk_level = r.risk_level AND f.top_merchant = r.top_merchant
   AND f.top_card_type = r.top_card_type
  GROUP BY f.window_start),
k AS (SELECT window_start FROM s UNION SELECT window_start FROM r)
SELECT k.window_start, COALESCE(s.stored_rows, 0) AS stored_rows,
       r.total_transactions AS recomputed_transactions, COALESCE(m.matching_rows, 0) AS matching_rows
FROM k LEFT JOIN s ON k.window_start = s.window_start LEFT JOIN r ON k.window_start = r.window_start
LEFT JOIN m ON k.window_start = m.window_start
"""


def daily_risk_summary(fw: DataFrame) -> DataFrame:
    """Stored windows rolled up by UTC day; exact duplicate rows count once."""
    rows = fw.distinct()
    return (rows.groupBy(utc_date(F.col("window_start")).alias("window_date"))
                .agg(F.count_distinct("window_start").alias("windows"),
                     F.count_distinct(F.when(F.col("risk_level") == HIGH_RISK, F.col("window_start")))
                     .alias("high_risk_windows"),
                     F.sum("total_transactions").cast("long").alias("transactions"),
                     F.sum("flagged_transactions").cast("long").alias("flagged")))


DAILY_RISK_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM fraud_windows)
SELECT CAST(timezone('UTC', window_start) AS DATE) AS window_date,
       COUNT(DISTINCT window_start) AS windows,
       COUNT(DISTINCT window_start) FILTER (WHERE risk_level = 'HIGH_RISK') AS high_risk_windows,
       CAST(SUM(total_transactions) AS BIGINT) AS transactions,
       CAST(SUM(flagged_transactions) AS BIGINT) AS flagged
FROM d GROUP BY 1
"""


def fraud_window_gaps(fw: DataFrame, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Window starts on the epoch-aligned grid between the first and last stored window that no
    stored row covers.

    The grid is generated from the two bounds, first in stretches of a thousand windows, which are
    dealt out and then filled in parallel. Its rows are matched to the stored starts with an anti-join.
    """
    width_us = window_seconds * 1_000_000
    start_us = F.unix_micros("window_start")
    floor_us = start_us - F.pmod(start_us, F.lit(width_us))
    bounds = fw.agg(F.min(floor_us).alias("lo"), F.max(floor_us).alias("hi"))
    stretch_us = 1000 * width_us
    stretches = bounds.select(
        "hi", F.explode(F.sequence("lo", "hi", F.lit(stretch_us))).alias("from_us"))
    to_us = F.least("hi", F.col("from_us") + F.lit(stretch_us - width_us))
    grid = stretches.repartition("from_us").select(
        F.explode(F.sequence("from_us", to_us, F.lit(width_us))).alias("us"))
    covered = fw.select(start_us.alias("us")).distinct()
    gaps = grid.join(covered, "us", "left_anti")
    return gaps.select(F.timestamp_micros("us").alias("window_start"),
                       F.timestamp_micros(F.col("us") + F.lit(width_us)).alias("window_end"))


FRAUD_WINDOW_GAPS_SQL = """
WITH b AS (
  SELECT MIN(epoch_us(window_start) // 300000000 * 300000000) AS lo,
         MAX(epoch_us(window_start) // 300000000 * 300000000) AS hi FROM fraud_windows),
g AS (SELECT UNNEST(generate_series(lo, hi, 300000000)) AS us FROM b)
SELECT make_timestamp(us) AS window_start, make_timestamp(us + 300000000) AS window_end
FROM g WHERE us NOT IN (SELECT epoch_us(window_start) FROM fraud_windows)
"""


def window_range_counts(fw: DataFrame, tx: DataFrame) -> DataFrame:
    """Streamed transactions in each stored window's closed range, both bounds included."""
    return closed_range_counts(fw, tx, "window_start", "window_end", "timestamp")


WINDOW_RANGE_COUNTS_SQL = """
WITH w AS (SELECT DISTINCT window_start, window_end FROM fraud_windows)
SELECT w.window_start, w.window_end, COUNT(t."timestamp") AS transactions
FROM w LEFT JOIN transactions_raw t ON t."timestamp" BETWEEN w.window_start AND w.window_end
GROUP BY 1, 2
"""


def high_risk_window_transactions(fw: DataFrame, tx: DataFrame) -> DataFrame:
    """The transactions in the closed range of each window that was stored as high-risk."""
    return events_in_ranges(fw.where(F.col("risk_level") == HIGH_RISK), tx)


HIGH_RISK_WINDOW_TRANSACTIONS_SQL = """
WITH w AS (SELECT DISTINCT window_start, window_end FROM fraud_windows WHERE risk_level = 'HIGH_RISK')
SELECT w.window_start, w.window_end, t.*
FROM w JOIN transactions_raw t ON t."timestamp" BETWEEN w.window_start AND w.window_end
"""


def _day_totals(s: DataFrame) -> DataFrame:
    return s.groupBy("settlement_date").agg(
        F.count(F.lit(1)).alias("day_rows"),
        F.sum("net_amount").alias("day_net"),
        F.sum("fee_amount").alias("day_fees"),
        F.count_if(F.col("settlement_status") == "REVERSED").alias("day_reversals"),
        F.count_if(F.col("settlement_status") == "HELD").alias("day_held"))


def three_way_report(fw: DataFrame, s: DataFrame, tx: DataFrame | None = None,
                     fan_out: bool = True) -> DataFrame:
    """Stored fraud windows with that day's settlement totals, newest window first.

    With ``fan_out`` (the report as first written, with its range join), every settlement measure
    is multiplied by ``k x max(n, 1)``: ``k`` stored rows share the window's seven key columns
    and ``n`` streamed transactions fall in its closed range. Without it each window shows its
    day's totals once; those totals repeat on every window of the day and must not be added
    across windows.
    """
    windows = fw.groupBy(*REPORT_KEYS).agg(F.count(F.lit(1)).alias("k"))
    days = _day_totals(s)
    joined = windows.join(days, utc_date(windows["window_start"]) == days["settlement_date"], "left")
    if fan_out:
        if tx is None:
            raise ValueError("the fan-out report needs the streamed transactions")
        n = closed_range_counts(windows, tx, "window_start", "window_end", "timestamp",
                                count_name="n")
        joined = joined.join(n, ["window_start", "window_end"], "left")
        factor = F.col("k") * F.greatest(F.coalesce(F.col("n"), F.lit(0)), F.lit(1))
        money = "decimal(38,2)"
    else:
        factor = F.lit(1)
        money = "decimal(28,2)"

    def count_of(c: str):
        return (F.coalesce(F.col(c), F.lit(0)) * factor).cast("long")

    return (joined.select(
                "window_start", "window_end",
                F.col("total_transactions").alias("streamed_transactions"),
                "flagged_transactions", "fraud_rate_pct", "risk_level", "top_merchant",
                count_of("day_rows").alias("settled_count"),
                (F.col("day_net") * factor).try_cast(money).alias("settled_net_revenue"),
                (F.col("day_fees") * factor).try_cast(money).alias("total_fees_paid"),
                count_of("day_reversals").alias("reversals"),
                count_of("day_held").alias("held_count"))
            .orderBy(F.desc("window_start")))


def _three_way_sql(fan_out: bool) -> str:
    """The report worked out as factors: ``k`` equal windows, ``n`` transactions and day totals."""
    keys, money = ", ".join(REPORT_KEYS), "DECIMAL(38,2)" if fan_out else "DECIMAL(28,2)"
    factor = f"""k * greatest(1, (
        SELECT COUNT(*) FROM transactions_raw
        WHERE "timestamp" >= window_start AND "timestamp" <= window_end))""" if fan_out else "1"
    return f"""
WITH stored AS (SELECT {keys}, COUNT(*) AS k FROM fraud_windows GROUP BY {keys}),
weighted AS (SELECT *, {factor} AS f, CAST(timezone('UTC', window_start) AS DATE) AS day FROM stored),
days AS (
  SELECT settlement_date AS day, COUNT(*) AS all_rows, SUM(net_amount) AS net, SUM(fee_amount) AS fees,
         COUNT(*) FILTER (WHERE settlement_status = 'REVERSED') AS reversed,
         COUNT(*) FILTER (WHERE settlement_status = 'HELD') AS held
  FROM settlements_daily GROUP BY settlement_date)
SELECT window_start, window_end, total_transactions AS streamed_transactions, flagged_transactions,
       fraud_rate_pct, risk_level, top_merchant,
       CAST(f * COALESCE(all_rows, 0) AS BIGINT) AS settled_count,
       CAST(f * net AS {money}) AS settled_net_revenue, CAST(f * fees AS {money}) AS total_fees_paid,
       CAST(f * COALESCE(reversed, 0) AS BIGINT) AS reversals,
       CAST(f * COALESCE(held, 0) AS BIGINT) AS held_count
FROM weighted LEFT JOIN days USING (day) ORDER BY window_start DESC
"""


THREE_WAY_REPORT_SQL = _three_way_sql(True)
THREE_WAY_REPORT_CORRECTED_SQL = _three_way_sql(False)


def _tx(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables_dir, "transactions_raw")


def _fw(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables_dir, "fraud_windows")


def fraud_windows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fraud_windows(_tx(spark, tables_dir))


def fraud_windows_hourly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fraud_windows(_tx(spark, tables_dir), duration="1 hour")


def window_merchant_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return window_merchant_counts(_tx(spark, tables_dir))


def window_card_volume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return window_card_volume(_tx(spark, tables_dir))


def fraud_window_consistency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fraud_window_consistency(_fw(spark, tables_dir))


def fraud_windows_recheck_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fraud_windows_recheck(_fw(spark, tables_dir), fraud_windows(_tx(spark, tables_dir)))


def daily_risk_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_risk_summary(_fw(spark, tables_dir))


def fraud_window_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fraud_window_gaps(_fw(spark, tables_dir))


def window_range_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return window_range_counts(_fw(spark, tables_dir), _tx(spark, tables_dir))


def high_risk_window_transactions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return high_risk_window_transactions(_fw(spark, tables_dir), _tx(spark, tables_dir))


def three_way_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return three_way_report(_fw(spark, tables_dir),
                            read_table(spark, tables_dir, "settlements_daily"),
                            _tx(spark, tables_dir), fan_out=True)


def three_way_report_corrected_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return three_way_report(_fw(spark, tables_dir),
                            read_table(spark, tables_dir, "settlements_daily"), fan_out=False)
