"""Settlement reports and checks over the loaded settlement table.

Every report is one aggregation with a map-side partial phase, so the shuffle carries at most one
row per group and task whatever the table size; grouping keys are taken as stored (case, spaces
and null are their own groups). Money sums are exact decimals; fee percentages are exact ratios of
sums rounded half away from zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.rounding import exact_percent, half_up, safe_money_sum
from ledgerlens.functions.text import js_trim
from ledgerlens.operators.duplicates import copies_and_versions
from ledgerlens.plans.sqltext import exact_percent_sql, trim_sql
from ledgerlens.schemas import SETTLEMENT_COLUMNS
from ledgerlens.session import ensure_utc
from ledgerlens.sources.tables import read_table

SETTLED, REVERSED, HELD = "SETTLED", "REVERSED", "HELD"
KNOWN_STATUSES = (SETTLED, REVERSED, HELD)
FEE_BAND = (0.015, 0.029)


def _status_is(value: str):
    return F.col("settlement_status") == F.lit(value)


def _money_totals(prefix_names: tuple[str, str, str]):
    gross, fees, net = prefix_names
    return [safe_money_sum(F.col("settled_amount")).alias(gross),
            safe_money_sum(F.col("fee_amount")).alias(fees),
            safe_money_sum(F.col("net_amount")).alias(net)]


def settlement_summary(s: DataFrame) -> DataFrame:
    """Settlements by status: count, gross, fees, net and the fee percentage of gross."""
    return (s.groupBy("settlement_status")
             .agg(F.count(F.lit(1)).alias("transactions"),
                  *_money_totals(("gross_volume", "total_fees", "net_revenue")),
                  exact_percent(F.sum("fee_amount"), F.sum("settled_amount"), 3)
                  .alias("avg_fee_pct"))
             .orderBy(F.desc_nulls_last("gross_volume"), F.asc_nulls_first("settlement_status")))


SETTLEMENT_SUMMARY_SQL = f"""
SELECT settlement_status,
       COUNT(*) AS transactions,
       CAST(SUM(settled_amount) AS DECIMAL(28,2)) AS gross_volume,
       CAST(SUM(fee_amount) AS DECIMAL(28,2)) AS total_fees,
       CAST(SUM(net_amount) AS DECIMAL(28,2)) AS net_revenue,
       {exact_percent_sql('SUM(fee_amount)', 'SUM(settled_amount)', 3)} AS avg_fee_pct
FROM settlements_daily
GROUP BY settlement_status
ORDER BY gross_volume DESC NULLS LAST, settlement_status NULLS FIRST
"""


def fee_analysis(s: DataFrame) -> DataFrame:
    """Settled volume and effective fee rate per card network, highest rate first."""
    return (s.where(_status_is(SETTLED))
             .groupBy("card_type")
             .agg(F.count(F.lit(1)).alias("settlements"),
                  *_money_totals(("gross", "fees", "net")),
                  exact_percent(F.sum("fee_amount"), F.sum("settled_amount"), 3)
                  .alias("effective_fee_rate"))
             .orderBy(F.desc_nulls_last("effective_fee_rate"), F.asc_nulls_first("card_type")))


FEE_ANALYSIS_SQL = f"""
SELECT card_type,
       COUNT(*) AS settlements,
       CAST(SUM(settled_amount) AS DECIMAL(28,2)) AS gross,
       CAST(SUM(fee_amount) AS DECIMAL(28,2)) AS fees,
       CAST(SUM(net_amount) AS DECIMAL(28,2)) AS net,
       {exact_percent_sql('SUM(fee_amount)', 'SUM(settled_amount)', 3)} AS effective_fee_rate
FROM settlements_daily
WHERE settlement_status = 'SETTLED'
GROUP BY card_type
ORDER BY effective_fee_rate DESC NULLS LAST, card_type NULLS FIRST
"""


def merchant_net_revenue(s: DataFrame) -> DataFrame:
    """Settled revenue per merchant: settlements, gross, fees and net, highest net first."""
    return (s.where(_status_is(SETTLED))
             .groupBy("merchant_name")
             .agg(F.count(F.lit(1)).alias("settlements"),
                  *_money_totals(("gross", "fees", "net_revenue")))
             .orderBy(F.desc_nulls_last("net_revenue"), F.asc_nulls_first("merchant_name")))


MERCHANT_NET_REVENUE_SQL = """
SELECT merchant_name,
       COUNT(*) AS settlements,
       CAST(SUM(settled_amount) AS DECIMAL(28,2)) AS gross,
       CAST(SUM(fee_amount) AS DECIMAL(28,2)) AS fees,
       CAST(SUM(net_amount) AS DECIMAL(28,2)) AS net_revenue
FROM settlements_daily
WHERE settlement_status = 'SETTLED'
GROUP BY merchant_name
ORDER BY net_revenue DESC NULLS LAST, merchant_name NULLS FIRST
"""


def settlement_control_totals(s: DataFrame) -> DataFrame:
    """Batch control totals: records, records per status, and total net."""
    agg = s.agg(F.count(F.lit(1)).alias("records"),
                F.count_if(_status_is(SETTLED)).alias("settled"),
                F.count_if(_status_is(REVERSED)).alias("reversed"),
                F.count_if(_status_is(HELD)).alias("held"),
                safe_money_sum(F.col("net_amount")).alias("total_net"))
    return agg.select("records", "settled", "reversed", "held",
                      (F.col("records") - F.col("settled") - F.col("reversed") - F.col("held"))
                      .alias("other"), "total_net")


SETTLEMENT_CONTROL_TOTALS_SQL = """
SELECT COUNT(*) AS records,
       COUNT(*) FILTER (WHERE settlement_status = 'SETTLED') AS settled,
       COUNT(*) FILTER (WHERE settlement_status = 'REVERSED') AS reversed,
       COUNT(*) FILTER (WHERE settlement_status = 'HELD') AS held,
       COUNT(*) FILTER (WHERE settlement_status IS NULL
                        OR settlement_status NOT IN ('SETTLED', 'REVERSED', 'HELD')) AS other,
       CAST(SUM(net_amount) AS DECIMAL(28,2)) AS total_net
FROM settlements_daily
"""


def daily_settlement_totals(s: DataFrame) -> DataFrame:
    """Per settlement date: rows, net and fee sums, reversals and held items."""
    return s.groupBy("settlement_date").agg(
        F.count(F.lit(1)).alias("settlements"),
        safe_money_sum(F.col("net_amount")).alias("net_amount"),
        safe_money_sum(F.col("fee_amount")).alias("fee_amount"),
        F.count_if(_status_is(REVERSED)).alias("reversals"),
        F.count_if(_status_is(HELD)).alias("held"))


DAILY_SETTLEMENT_TOTALS_SQL = """
SELECT settlement_date,
       COUNT(*) AS settlements,
       CAST(SUM(net_amount) AS DECIMAL(28,2)) AS net_amount,
       CAST(SUM(fee_amount) AS DECIMAL(28,2)) AS fee_amount,
       COUNT(*) FILTER (WHERE settlement_status = 'REVERSED') AS reversals,
       COUNT(*) FILTER (WHERE settlement_status = 'HELD') AS held
FROM settlements_daily
GROUP BY settlement_date
"""


def merchant_reversal_rates(s: DataFrame) -> DataFrame:
    """Share of each merchant's settlements that were reversed, with held counts."""
    agg = s.groupBy("merchant_name").agg(
        F.count(F.lit(1)).alias("settlements"),
        F.count_if(_status_is(REVERSED)).alias("reversed"),
        F.count_if(_status_is(HELD)).alias("held"))
    pct = exact_percent(F.col("reversed"), F.col("settlements"), 2, precision=5)
    return agg.withColumn("reversal_pct", pct)


MERCHANT_REVERSAL_RATES_SQL = f"""
WITH m AS (
  SELECT merchant_name, COUNT(*) AS settlements,
         COUNT(*) FILTER (WHERE settlement_status = 'REVERSED') AS reversed,
         COUNT(*) FILTER (WHERE settlement_status = 'HELD') AS held
  FROM settlements_daily GROUP BY merchant_name)
SELECT merchant_name, settlements, reversed, held,
       CAST({exact_percent_sql('reversed', 'settlements', 2, scale_in=0)} AS DECIMAL(5,2))
         AS reversal_pct
FROM m
"""


def settlement_quality(s: DataFrame) -> DataFrame:
    """Data-quality checks: ids present, settlement ids unique, statuses known, net consistent."""
    def blank(c):
        return F.col(c).isNull() | (js_trim(F.col(c)) == "")

    net_ok = F.col("net_amount") == F.col("settled_amount") - F.col("fee_amount")
    agg = s.agg(
        F.count_if(blank("settlement_id") | blank("transaction_id")).alias("ids_present"),
        (F.count(F.lit(1)) - F.count_distinct("settlement_id")).alias("settlement_id_unique"),
        F.count_if(~F.coalesce(F.col("settlement_status").isin(*KNOWN_STATUSES), F.lit(False)))
        .alias("status_known"),
        F.count_if(~F.coalesce(net_ok, F.lit(False))).alias("net_consistent"))
    checks = ["ids_present", "settlement_id_unique", "status_known", "net_consistent"]
    return (agg.unpivot([], checks, "check_name", "violations")
               .select("check_name", F.col("violations").cast("long").alias("violations"),
                       (F.col("violations") == 0).alias("passed")))


SETTLEMENT_QUALITY_SQL = f"""
WITH c AS (
  SELECT
    COUNT(*) FILTER (WHERE settlement_id IS NULL OR transaction_id IS NULL
                     OR {trim_sql('settlement_id')} = '' OR {trim_sql('transaction_id')} = '')
      AS ids_present,
    COUNT(*) - COUNT(DISTINCT settlement_id) AS settlement_id_unique,
    COUNT(*) FILTER (WHERE settlement_status IS NULL
                     OR settlement_status NOT IN ('SETTLED', 'REVERSED', 'HELD')) AS status_known,
    COUNT(*) FILTER (WHERE net_amount IS NULL OR settled_amount IS NULL OR fee_amount IS NULL
                     OR net_amount <> settled_amount - fee_amount) AS net_consistent
  FROM settlements_daily)
SELECT check_name, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed
FROM c UNPIVOT (violations FOR check_name IN
  (ids_present, settlement_id_unique, status_known, net_consistent))
"""


def settlement_net_mismatches(s: DataFrame) -> DataFrame:
    """Rows whose net amount is not settled amount minus fee, with the difference."""
    expected = F.col("settled_amount") - F.col("fee_amount")
    diff = (F.col("net_amount") - expected).cast("decimal(20,2)")
    return (s.where(F.col("settled_amount").isNotNull() & F.col("fee_amount").isNotNull()
                    & F.col("net_amount").isNotNull() & (F.col("net_amount") != expected))
             .select("settlement_id", "transaction_id", "settled_amount", "fee_amount",
                     "net_amount", diff.alias("difference")))


SETTLEMENT_NET_MISMATCHES_SQL = """
SELECT settlement_id, transaction_id, settled_amount, fee_amount, net_amount,
       CAST(net_amount - (settled_amount - fee_amount) AS DECIMAL(20,2)) AS difference
FROM settlements_daily
WHERE settled_amount IS NOT NULL AND fee_amount IS NOT NULL AND net_amount IS NOT NULL
  AND net_amount <> settled_amount - fee_amount
"""


def fee_rate_outliers(s: DataFrame, band: tuple[float, float] = FEE_BAND) -> DataFrame:
    """Settled records whose fee lies outside the fee band of the settled amount."""
    low = half_up(F.col("settled_amount") * F.lit(band[0]).cast("decimal(6,4)"))
    high = half_up(F.col("settled_amount") * F.lit(band[1]).cast("decimal(6,4)"))
    fee = F.col("fee_amount")
    return (s.where(_status_is(SETTLED) & (F.col("settled_amount") > 0) & fee.isNotNull())
             .where((fee < low) | (fee > high))
             .select("settlement_id", "settled_amount", "fee_amount",
                     exact_percent(fee, F.col("settled_amount"), 3).alias("fee_pct")))


FEE_RATE_OUTLIERS_SQL = f"""
SELECT settlement_id, settled_amount, fee_amount,
       {exact_percent_sql('fee_amount', 'settled_amount', 3)} AS fee_pct
FROM settlements_daily
WHERE settlement_status = 'SETTLED' AND settled_amount > 0 AND fee_amount IS NOT NULL
  AND (fee_amount < ROUND(settled_amount * CAST(0.015 AS DECIMAL(6,4)), 2)
       OR fee_amount > ROUND(settled_amount * CAST(0.029 AS DECIMAL(6,4)), 2))
"""


def duplicate_settlement_ids(s: DataFrame) -> DataFrame:
    """Settlement ids on two or more rows: copies, distinct versions and the statuses seen."""
    statuses = F.array_sort(F.collect_set("settlement_status")).alias("statuses")
    return copies_and_versions(s, "settlement_id", SETTLEMENT_COLUMNS, extra=[statuses])


_ALL_SETTLEMENT_COLUMNS = ", ".join(SETTLEMENT_COLUMNS)

DUPLICATE_SETTLEMENT_IDS_SQL = f"""
WITH v AS (
  SELECT {_ALL_SETTLEMENT_COLUMNS}, COUNT(*) AS n
  FROM settlements_daily
  GROUP BY {_ALL_SETTLEMENT_COLUMNS})
SELECT settlement_id, CAST(SUM(n) AS BIGINT) AS copies, COUNT(*) AS versions,
       COALESCE(list_sort(list_distinct(
         list(settlement_status) FILTER (WHERE settlement_status IS NOT NULL))), []::VARCHAR[])
         AS statuses
FROM v GROUP BY settlement_id HAVING SUM(n) >= 2
"""


def price_settlements(charges: DataFrame) -> DataFrame:
    """Price charges into settlement amounts; reversed, held or unknown charges get zeros.

    A settled charge's fee is its amount times the fee rate read as the decimal it prints as
    (four places at most), rounded half-up to cents; net is settled minus fee.
    """
    status = F.upper(js_trim(F.col("settlement_status")))
    rate = F.col("fee_rate").try_cast("decimal(12,4)")
    charged = F.col("charged_amount")
    fee = half_up(charged * rate)
    zero = F.lit(0).cast("decimal(18,2)")
    settled = status == F.lit(SETTLED)
    return charges.select(
        "charge_id", "transaction_id",
        F.when(settled, charged).otherwise(zero).cast("decimal(18,2)").alias("settled_amount"),
        F.when(settled, fee).otherwise(zero).alias("fee_amount"),
        F.when(settled, (charged - fee).try_cast("decimal(18,2)")).otherwise(zero)
        .alias("net_amount"),
        status.alias("settlement_status"),
        "settlement_date", "merchant_name", "card_type")


PRICE_SETTLEMENTS_SQL = f"""
WITH c AS (
  SELECT *, upper({trim_sql('settlement_status')}) AS status,
         ROUND(charged_amount * CAST(CAST(fee_rate AS VARCHAR) AS DECIMAL(12,4)), 2) AS fee
  FROM settlement_charges)
SELECT charge_id, transaction_id,
       CAST(CASE WHEN status = 'SETTLED' THEN charged_amount ELSE 0 END AS DECIMAL(18,2))
         AS settled_amount,
       CAST(CASE WHEN status = 'SETTLED' THEN fee ELSE 0 END AS DECIMAL(18,2)) AS fee_amount,
       CAST(CASE WHEN status = 'SETTLED' THEN charged_amount - fee ELSE 0 END AS DECIMAL(18,2))
         AS net_amount,
       status AS settlement_status, settlement_date, merchant_name, card_type
FROM c
"""


def _settlements(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables_dir, "settlements_daily")


def settlement_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return settlement_summary(_settlements(spark, tables_dir))


def fee_analysis_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fee_analysis(_settlements(spark, tables_dir))


def merchant_net_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merchant_net_revenue(_settlements(spark, tables_dir))


def settlement_control_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return settlement_control_totals(_settlements(spark, tables_dir))


def daily_settlement_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_settlement_totals(_settlements(spark, tables_dir))


def merchant_reversal_rates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merchant_reversal_rates(_settlements(spark, tables_dir))


def settlement_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return settlement_quality(_settlements(spark, tables_dir))


def settlement_net_mismatches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return settlement_net_mismatches(_settlements(spark, tables_dir))


def fee_rate_outliers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fee_rate_outliers(_settlements(spark, tables_dir))


def duplicate_settlement_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_settlement_ids(_settlements(spark, tables_dir))


def price_settlements_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return price_settlements(read_table(spark, tables_dir, "settlement_charges"))
