"""Cross-table audit: one row per check over transactions, settlements and fraud windows.

The checks fall in five areas: row counts (each stored window counts the transactions in it), settlement data quality, normalisation (statuses and names as the loader leaves
them), fraud logic (window counts, rate and risk level, and the producer's amount rule), and the
three-way report (windows whose settlement figures the fan-out report multiplies).

Each area is one global aggregation with a map-side partial phase, so every table is read in a
single pass per area and the shuffle carries one row per task; the results are stacked with
``unionByName``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.text import js_trim
from ledgerlens.functions.timestamps import utc_date
from ledgerlens.operators.ranges import closed_range_counts
from ledgerlens.operators.windows import DEFAULT_DURATION
from ledgerlens.plans.fraud import REPORT_KEYS, fraud_window_consistency
from ledgerlens.plans.settlements import settlement_quality
from ledgerlens.plans.sqltext import binary_round_sql, trim_sql
from ledgerlens.plans.transactions import FLAG_THRESHOLD
from ledgerlens.session import ensure_utc
from ledgerlens.sources.tables import read_table

FRAUD_LOGIC_CHECKS = ("flagged_within_total", "rate_matches", "risk_matches")


def _checks(agg: DataFrame, area: str, names: list[str]) -> DataFrame:
    return (agg.unpivot([], names, "check_name", "violations")
               .select(F.lit(area).alias("area"), "check_name",
                       F.col("violations").cast("long").alias("violations")))


def _with_area(checks: DataFrame, area: str) -> DataFrame:
    return checks.select(F.lit(area).alias("area"), "check_name", "violations")


def payment_audit(tx: DataFrame, s: DataFrame, fw: DataFrame) -> DataFrame:
    """``area, check_name, violations, passed`` for every check, sorted by area and name."""
    counted = tx.where(F.col("timestamp").isNotNull()).groupBy(
        F.window("timestamp", DEFAULT_DURATION)["start"].alias("window_start")).agg(
        F.count("*").alias("n"))
    stored = fw.groupBy("window_start").agg(F.sum("total_transactions").alias("w"))
    wrong = F.coalesce("w", F.lit(0)) != F.coalesce("n", F.lit(0))
    row_counts = _checks(
        counted.join(stored, "window_start", "full").agg(
            F.count_if(wrong).alias("window_totals_cover_transactions")),
        "row_counts", ["window_totals_cover_transactions"])

    quality = _with_area(settlement_quality(s), "data_quality")

    def untrimmed(c: str):
        return F.coalesce(js_trim(F.col(c)) != F.col(c), F.lit(False))

    status = F.col("settlement_status")
    normal = _checks(s.agg(
        F.count_if(F.coalesce(status != F.upper(js_trim(status)), F.lit(False)))
        .alias("status_trimmed_upper"),
        F.count_if(untrimmed("merchant_name") | untrimmed("card_type")
                   | untrimmed("bank_reference")).alias("names_trimmed")),
        "normalisation", ["status_trimmed_upper", "names_trimmed"])

    windows = fraud_window_consistency(fw).where(F.col("check_name").isin(*FRAUD_LOGIC_CHECKS))
    amount_rule = _checks(tx.agg(
        F.count_if((F.col("amount") > F.lit(FLAG_THRESHOLD))
                   & ~F.coalesce(F.col("is_flagged"), F.lit(False))).alias("amount_rule_flagged")),
        "fraud_logic", ["amount_rule_flagged"])
    fraud = _with_area(windows, "fraud_logic").unionByName(amount_rule)

    keyed = fw.groupBy(*REPORT_KEYS).agg(F.count(F.lit(1)).alias("k"))
    n = closed_range_counts(keyed, tx, "window_start", "window_end", "timestamp", count_name="n")
    days = s.where(F.col("settlement_date").isNotNull()).select("settlement_date").distinct()
    inflated = (keyed.join(n, ["window_start", "window_end"], "left")
                     .join(days, utc_date(keyed["window_start"]) == days["settlement_date"], "left_semi")
                     .agg(F.count_if(F.col("k") * F.greatest(F.coalesce("n", F.lit(0)), F.lit(1)) > 1)
                          .alias("three_way_fan_out")))
    three_way = _checks(inflated, "three_way_join", ["three_way_fan_out"])

    return (row_counts.unionByName(quality).unionByName(normal).unionByName(fraud)
                      .unionByName(three_way)
                      .select("area", "check_name", "violations",
                              (F.col("violations") == 0).alias("passed"))
                      .orderBy("area", "check_name"))


PAYMENT_AUDIT_SQL = f"""
WITH rc AS (
  SELECT COUNT(*) FILTER (WHERE COALESCE(w, 0) <> COALESCE(n, 0)) AS v
  FROM (SELECT epoch_us(window_start) AS start_us, SUM(total_transactions) AS w FROM fraud_windows GROUP BY ALL)
  FULL JOIN (SELECT epoch_us("timestamp") // 300000000 * 300000000 AS start_us, COUNT(*) AS n
             FROM transactions_raw WHERE "timestamp" IS NOT NULL GROUP BY ALL) USING (start_us)),
q AS (
  SELECT
    COUNT(*) FILTER (WHERE settlement_id IS NULL OR transaction_id IS NULL
                     OR {trim_sql('settlement_id')} = '' OR {trim_sql('transaction_id')} = '') AS ids_present,
    COUNT(*) - COUNT(DISTINCT settlement_id) AS settlement_id_unique,
    COUNT(*) FILTER (WHERE settlement_status IS NULL
                     OR settlement_status NOT IN ('SETTLED', 'REVERSED', 'HELD')) AS status_known,
    COUNT(*) FILTER (WHERE net_amount IS NULL OR settled_amount IS NULL OR fee_amount IS NULL
                     OR net_amount <> settled_amount - fee_amount) AS net_consistent,
    COUNT(*) FILTER (WHERE settlement_status <> upper({trim_sql('settlement_status')}))
      AS status_trimmed_upper,
    COUNT(*) FILTER (WHERE merchant_name <> {trim_sql('merchant_name')}
                     OR card_type <> {trim_sql('card_type')}
                     OR bank_reference <> {trim_sql('bank_reference')}) AS names_trimmed
  FROM settlements_daily),
f AS (
  SELECT
    COUNT(*) FILTER (WHERE flagged_transactions > total_transactions
                     OR flagged_volume > total_volume) AS flagged_within_total,
    COUNT(*) FILTER (WHERE total_transactions = 0 OR fraud_rate_pct IS NULL OR fraud_rate_pct <>
        {binary_round_sql('flagged_transactions::DOUBLE / total_transactions::DOUBLE * 100')})
      AS rate_matches,
    COUNT(*) FILTER (WHERE risk_level IS NULL OR fraud_rate_pct IS NULL OR risk_level <>
        CASE WHEN fraud_rate_pct >= 10.0 THEN 'HIGH_RISK' ELSE 'NORMAL' END) AS risk_matches
  FROM fraud_windows),
a AS (
  SELECT COUNT(*) FILTER (WHERE amount > {FLAG_THRESHOLD} AND NOT COALESCE(is_flagged, false)) AS v
  FROM transactions_raw),
k AS (
  SELECT {", ".join(REPORT_KEYS)}, COUNT(*) AS k FROM fraud_windows GROUP BY ALL),
kn AS (
  SELECT k.*, COUNT(t."timestamp") AS n
  FROM k LEFT JOIN transactions_raw t ON t."timestamp" BETWEEN k.window_start AND k.window_end
  GROUP BY ALL),
tw AS (
  SELECT COUNT(*) FILTER (WHERE k * GREATEST(n, 1) > 1) AS v FROM kn
  WHERE CAST(window_start AS DATE) IN
        (SELECT settlement_date FROM settlements_daily WHERE settlement_date IS NOT NULL)),
allc AS (
  SELECT 'row_counts' AS area, 'window_totals_cover_transactions' AS check_name, v AS violations FROM rc
  UNION ALL SELECT 'data_quality', 'ids_present', ids_present FROM q
  UNION ALL SELECT 'data_quality', 'settlement_id_unique', settlement_id_unique FROM q
  UNION ALL SELECT 'data_quality', 'status_known', status_known FROM q
  UNION ALL SELECT 'data_quality', 'net_consistent', net_consistent FROM q
  UNION ALL SELECT 'normalisation', 'status_trimmed_upper', status_trimmed_upper FROM q
  UNION ALL SELECT 'normalisation', 'names_trimmed', names_trimmed FROM q
  UNION ALL SELECT 'fraud_logic', 'flagged_within_total', flagged_within_total FROM f
  UNION ALL SELECT 'fraud_logic', 'rate_matches', rate_matches FROM f
  UNION ALL SELECT 'fraud_logic', 'risk_matches', risk_matches FROM f
  UNION ALL SELECT 'fraud_logic', 'amount_rule_flagged', v FROM a
  UNION ALL SELECT 'three_way_join', 'three_way_fan_out', v FROM tw)
SELECT area, check_name, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed
FROM allc ORDER BY area, check_name
"""


def payment_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return payment_audit(read_table(spark, tables_dir, "transactions_raw"),
                         read_table(spark, tables_dir, "settlements_daily"),
                         read_table(spark, tables_dir, "fraud_windows"))
