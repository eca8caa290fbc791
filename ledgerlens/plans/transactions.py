"""Analytics over the landed transaction stream.

Group-bys carry a map-side partial phase, so a merchant or user holding a large share of the rows
costs one partial row per task in the shuffle. Lookups against the merchant directory are plain
joins; Spark broadcasts the directory when its measured size is under the broadcast threshold and
shuffles both sides otherwise, and the transaction side is reduced to one row per merchant name
first wherever the result only needs per-name totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.rounding import safe_money_sum
from ledgerlens.functions.sketches import DISTINCT_LG_K, approx_distinct
from ledgerlens.functions.text import js_trim
from ledgerlens.functions.timestamps import utc_date
from ledgerlens.operators.duplicates import copies_and_versions
from ledgerlens.operators.ranking import top_key
from ledgerlens.operators.windows import DEFAULT_DURATION, fraud_rate
from ledgerlens.plans.sqltext import binary_round_sql, trim_sql
from ledgerlens.schemas import TRANSACTION_COLUMNS
from ledgerlens.session import ensure_utc
from ledgerlens.sources.tables import read_table

FLAG_THRESHOLD = 3000
TOP_USERS = 100
_ALL_TX = ", ".join(TRANSACTION_COLUMNS)


def _flagged():
    return F.coalesce(F.col("is_flagged"), F.lit(False))


def _zero_if_null(c):
    return F.coalesce(c, F.lit(0).cast("decimal(28,2)"))


def merchant_fraud_rates(tx: DataFrame) -> DataFrame:
    """Per merchant: rows, flagged rows and volume, fraud rate and chargebacks."""
    agg = tx.groupBy("merchant_name").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(_flagged()).alias("flagged"),
        _zero_if_null(safe_money_sum(F.when(_flagged(), F.col("amount")))).alias("flagged_volume"),
        F.count_if(F.col("transaction_type") == "chargeback").alias("chargebacks"))
    return agg.select("merchant_name", "transactions", "flagged", "flagged_volume",
                      fraud_rate(F.col("flagged"), F.col("transactions")).alias("fraud_rate_pct"),
                      "chargebacks")


MERCHANT_FRAUD_RATES_SQL = f"""
WITH m AS (
  SELECT merchant_name, COUNT(*) AS transactions,
         COUNT(*) FILTER (WHERE is_flagged) AS flagged,
         CAST(COALESCE(SUM(amount) FILTER (WHERE is_flagged), 0) AS DECIMAL(28,2)) AS flagged_volume,
         COUNT(*) FILTER (WHERE transaction_type = 'chargeback') AS chargebacks
  FROM transactions_raw GROUP BY merchant_name)
SELECT merchant_name, transactions, flagged, flagged_volume,
       {binary_round_sql('flagged::DOUBLE / transactions::DOUBLE * 100')} AS fraud_rate_pct,
       chargebacks
FROM m
"""


def card_network_volume(tx: DataFrame) -> DataFrame:
    """Per card network: rows, volume, flagged rows and flagged volume."""
    return tx.groupBy("card_type").agg(
        F.count(F.lit(1)).alias("transactions"),
        safe_money_sum(F.col("amount")).alias("volume"),
        F.count_if(_flagged()).alias("flagged"),
        _zero_if_null(safe_money_sum(F.when(_flagged(), F.col("amount")))).alias("flagged_volume"))


CARD_NETWORK_VOLUME_SQL = """
SELECT card_type, COUNT(*) AS transactions, CAST(SUM(amount) AS DECIMAL(28,2)) AS volume,
       COUNT(*) FILTER (WHERE is_flagged) AS flagged,
       CAST(COALESCE(SUM(amount) FILTER (WHERE is_flagged), 0) AS DECIMAL(28,2)) AS flagged_volume
FROM transactions_raw GROUP BY card_type
"""


def _count_and_volume(tx: DataFrame, key: str) -> DataFrame:
    return tx.groupBy(key).agg(F.count(F.lit(1)).alias("transactions"),
                               safe_money_sum(F.col("amount")).alias("volume"))


def currency_totals(tx: DataFrame) -> DataFrame:
    """Rows and volume per currency code as received; currencies are not converted."""
    return _count_and_volume(tx, "currency")


CURRENCY_TOTALS_SQL = """
SELECT currency, COUNT(*) AS transactions, CAST(SUM(amount) AS DECIMAL(28,2)) AS volume
FROM transactions_raw GROUP BY currency
"""


def transaction_type_totals(tx: DataFrame) -> DataFrame:
    """Rows and volume per transaction type; refunds add like any other amount."""
    return _count_and_volume(tx, "transaction_type")


TRANSACTION_TYPE_TOTALS_SQL = """
SELECT transaction_type, COUNT(*) AS transactions, CAST(SUM(amount) AS DECIMAL(28,2)) AS volume
FROM transactions_raw GROUP BY transaction_type
"""


def enrich_merchants(tx: DataFrame, merchants: DataFrame) -> DataFrame:
    """Each transaction with the directory's category for its exact merchant name."""
    directory = merchants.select("merchant_name",
                                 F.col("merchant_category").alias("directory_category"))
    return tx.join(directory, "merchant_name", "left").select(*TRANSACTION_COLUMNS,
                                                              "directory_category")


ENRICH_MERCHANTS_SQL = f"""
SELECT {', '.join('t.' + c for c in TRANSACTION_COLUMNS)}, m.merchant_category AS directory_category
FROM transactions_raw t LEFT JOIN merchants m ON t.merchant_name = m.merchant_name
"""


def category_volume(tx: DataFrame, merchants: DataFrame) -> DataFrame:
    """Rows and volume per directory category (the transaction's own category is not used)."""
    per_name = tx.groupBy("merchant_name").agg(F.count(F.lit(1)).alias("n"),
                                               F.sum("amount").alias("v"))
    directory = merchants.select("merchant_name", "merchant_category")
    return (per_name.join(directory, "merchant_name", "left")
                    .groupBy("merchant_category")
                    .agg(F.sum("n").cast("long").alias("transactions"),
                         safe_money_sum(F.col("v")).alias("volume")))


CATEGORY_VOLUME_SQL = """
SELECT m.merchant_category, COUNT(*) AS transactions, CAST(SUM(t.amount) AS DECIMAL(28,2)) AS volume
FROM transactions_raw t LEFT JOIN merchants m ON t.merchant_name = m.merchant_name
GROUP BY m.merchant_category
"""


def user_transaction_totals(tx: DataFrame) -> DataFrame:
    """Per user: rows, volume, flagged rows, first and last seen."""
    return tx.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        safe_money_sum(F.col("amount")).alias("volume"),
        F.count_if(_flagged()).alias("flagged"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"))


USER_TRANSACTION_TOTALS_SQL = """
SELECT user_id, COUNT(*) AS transactions, CAST(SUM(amount) AS DECIMAL(28,2)) AS volume,
       COUNT(*) FILTER (WHERE is_flagged) AS flagged,
       MIN("timestamp") AS first_seen, MAX("timestamp") AS last_seen
FROM transactions_raw GROUP BY user_id
"""


def top_users_by_volume(tx: DataFrame, k: int = TOP_USERS) -> DataFrame:
    """The ``k`` users with the largest volume, ranked 1..k, ties by user id.

    ``orderBy(...).limit(k)`` plans as a per-task top-k followed by one merge of k rows per task,
    so ranking the k survivors needs no shuffle of the users.
    """
    users = (tx.where(F.col("user_id").isNotNull())
               .groupBy("user_id")
               .agg(safe_money_sum(F.col("amount")).alias("volume"),
                    F.count(F.lit(1)).alias("transactions"))
               .where(F.col("volume").isNotNull()))
    top = users.orderBy(F.desc("volume"), F.asc("user_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("volume"), F.asc("user_id")))
    return top.select(rank.cast("int").alias("rank"), "user_id", "volume", "transactions")


TOP_USERS_BY_VOLUME_SQL = """
WITH u AS (
  SELECT user_id, CAST(SUM(amount) AS DECIMAL(28,2)) AS volume, COUNT(*) AS transactions
  FROM transactions_raw WHERE user_id IS NOT NULL GROUP BY user_id HAVING SUM(amount) IS NOT NULL)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY volume DESC, user_id) AS INTEGER) AS rank,
       user_id, volume, transactions
FROM u ORDER BY volume DESC, user_id LIMIT 100
"""


def merchant_category_conflicts(tx: DataFrame) -> DataFrame:
    """Merchants whose rows carry two or more categories, with their main category."""
    pairs = (tx.where(F.col("merchant_name").isNotNull())
               .groupBy("merchant_name", "merchant_category")
               .agg(F.count(F.lit(1)).alias("n")))
    category = F.col("merchant_category")
    return (pairs.groupBy("merchant_name")
                 .agg(F.count(category).alias("categories"),
                      F.sum("n").cast("long").alias("transactions"),
                      top_key(category, F.when(category.isNotNull(), F.col("n")))
                      .alias("main_category"))
                 .where(F.col("categories") >= 2))


MERCHANT_CATEGORY_CONFLICTS_SQL = """
WITH p AS (
  SELECT merchant_name, merchant_category, COUNT(*) AS n
  FROM transactions_raw WHERE merchant_name IS NOT NULL GROUP BY ALL),
r AS (
  SELECT merchant_name, merchant_category,
         ROW_NUMBER() OVER (PARTITION BY merchant_name ORDER BY n DESC, merchant_category) AS rn
  FROM p WHERE merchant_category IS NOT NULL)
SELECT p.merchant_name, COUNT(p.merchant_category) AS categories, CAST(SUM(p.n) AS BIGINT) AS transactions,
       ANY_VALUE(r.merchant_category) AS main_category
FROM p LEFT JOIN r ON p.merchant_name = r.merchant_name AND r.rn = 1
GROUP BY p.merchant_name HAVING COUNT(p.merchant_category) >= 2
"""


def _loose(name):
    """A merchant name compared loosely: trimmed of white space and lower-cased."""
    return F.lower(js_trim(name))


def unknown_merchants(tx: DataFrame, merchants: DataFrame) -> DataFrame:
    """Stream merchant names the directory does not know, flagging case or spacing variants."""
    names = (tx.where(F.col("merchant_name").isNotNull())
               .groupBy("merchant_name").agg(F.count(F.lit(1)).alias("transactions")))
    unknown = names.join(merchants.select("merchant_name"), "merchant_name", "left_anti")
    loose = (merchants.select(_loose(F.col("merchant_name")).alias("loose")).distinct()
                      .withColumn("hit", F.lit(True)))
    return (unknown.withColumn("loose", _loose(F.col("merchant_name")))
                   .join(loose, "loose", "left")
                   .select("merchant_name", "transactions",
                           F.coalesce(F.col("hit"), F.lit(False)).alias("near_match")))


UNKNOWN_MERCHANTS_SQL = f"""
WITH n AS (
  SELECT merchant_name, COUNT(*) AS transactions FROM transactions_raw
  WHERE merchant_name IS NOT NULL GROUP BY merchant_name),
u AS (SELECT * FROM n WHERE merchant_name NOT IN (SELECT merchant_name FROM merchants)),
d AS (SELECT DISTINCT lower({trim_sql('merchant_name')}) AS loose FROM merchants)
SELECT u.merchant_name, u.transactions,
       lower({trim_sql('u.merchant_name')}) IN (SELECT loose FROM d) AS near_match
FROM u
"""


def daily_transaction_totals(tx: DataFrame) -> DataFrame:
    """Per UTC day: rows, volume, flagged rows and distinct users."""
    return (tx.where(F.col("timestamp").isNotNull())
              .groupBy(utc_date(F.col("timestamp")).alias("event_date"))
              .agg(F.count(F.lit(1)).alias("transactions"),
                   safe_money_sum(F.col("amount")).alias("volume"),
                   F.count_if(_flagged()).alias("flagged"),
                   F.count_distinct("user_id").alias("users")))


DAILY_TRANSACTION_TOTALS_SQL = """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS event_date, COUNT(*) AS transactions,
       CAST(SUM(amount) AS DECIMAL(28,2)) AS volume,
       COUNT(*) FILTER (WHERE is_flagged) AS flagged, COUNT(DISTINCT user_id) AS users
FROM transactions_raw WHERE "timestamp" IS NOT NULL GROUP BY 1
"""


def flag_rule_agreement(tx: DataFrame, threshold: int = FLAG_THRESHOLD) -> DataFrame:
    """Cross-tabulation of the producer's flag against the amount rule."""
    rule = F.col("amount") > F.lit(threshold).cast("decimal(18,2)")
    return (tx.groupBy(F.col("is_flagged").alias("producer_flag"), rule.alias("rule_flag"))
              .agg(F.count(F.lit(1)).alias("transactions"),
                   safe_money_sum(F.col("amount")).alias("volume")))


FLAG_RULE_AGREEMENT_SQL = """
SELECT is_flagged AS producer_flag, amount > 3000.00 AS rule_flag, COUNT(*) AS transactions,
       CAST(SUM(amount) AS DECIMAL(28,2)) AS volume
FROM transactions_raw GROUP BY 1, 2
"""


def flag_transactions(tx: DataFrame, threshold: int = FLAG_THRESHOLD) -> DataFrame:
    """Recompute ``is_flagged`` with the amount rule: amount strictly above the threshold."""
    rule = F.coalesce(F.col("amount") > F.lit(threshold).cast("decimal(18,2)"), F.lit(False))
    return tx.withColumn("is_flagged", rule).select(*TRANSACTION_COLUMNS)


FLAG_TRANSACTIONS_SQL = f"""
SELECT {', '.join('COALESCE(amount > 3000.00, false) AS is_flagged' if c == 'is_flagged' else c
                  for c in TRANSACTION_COLUMNS)}
FROM transactions_raw
"""


def deduplicate_transactions(tx: DataFrame) -> DataFrame:
    """Each distinct row once; rows differing in any column all stay."""
    return tx.select(*TRANSACTION_COLUMNS).distinct()


DEDUPLICATE_TRANSACTIONS_SQL = f"SELECT DISTINCT {_ALL_TX} FROM transactions_raw"


def duplicate_transaction_ids(tx: DataFrame) -> DataFrame:
    """Transaction ids on two or more rows: copies and distinct versions."""
    return copies_and_versions(tx, "transaction_id", TRANSACTION_COLUMNS)


DUPLICATE_TRANSACTION_IDS_SQL = f"""
WITH v AS (SELECT {_ALL_TX}, COUNT(*) AS n FROM transactions_raw
           WHERE transaction_id IS NOT NULL GROUP BY ALL)
SELECT transaction_id, CAST(SUM(n) AS BIGINT) AS copies, COUNT(*) AS versions
FROM v GROUP BY transaction_id HAVING SUM(n) >= 2
"""


def distinct_users_per_window_approx(tx: DataFrame, duration: str = DEFAULT_DURATION,
                                     lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Per five-minute window: exact rows and a HyperLogLog estimate of distinct users.

    The sketch keeps per-window memory bounded however many users a window holds, and the
    partial sketches merge map-side, so no (window, user) pairs are shuffled.
    """
    agg = (tx.where(F.col("timestamp").isNotNull())
             .groupBy(F.window("timestamp", duration).alias("w"))
             .agg(F.count(F.lit(1)).alias("transactions"),
                  approx_distinct("user_id", lg_k).alias("users")))
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "transactions", "users")


def amount_percentiles_by_card_approx(tx: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile amounts per card network.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so it aggregates map-side;
    with ``accuracy`` 10,000 the rank error is at most 1/10,000 of the group's size.
    """
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    agg = (tx.where(F.col("amount").isNotNull())
             .groupBy("card_type")
             .agg(F.count(F.lit(1)).alias("amounts"), q.alias("q")))
    return agg.select("card_type", "amounts",
                      *[F.col("q")[i].cast("decimal(18,2)").alias(name)
                        for i, name in enumerate(("p50", "p90", "p99"))])


def _tx(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables_dir, "transactions_raw")


def _merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "merchants")


def merchant_fraud_rates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merchant_fraud_rates(_tx(spark, tables_dir))


def card_network_volume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return card_network_volume(_tx(spark, tables_dir))


def currency_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return currency_totals(_tx(spark, tables_dir))


def transaction_type_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transaction_type_totals(_tx(spark, tables_dir))


def enrich_merchants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich_merchants(_tx(spark, tables_dir), _merchants(spark, tables_dir))


def category_volume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_volume(_tx(spark, tables_dir), _merchants(spark, tables_dir))


def user_transaction_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_transaction_totals(_tx(spark, tables_dir))


def top_users_by_volume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_users_by_volume(_tx(spark, tables_dir))


def merchant_category_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merchant_category_conflicts(_tx(spark, tables_dir))


def unknown_merchants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unknown_merchants(_tx(spark, tables_dir), _merchants(spark, tables_dir))


def daily_transaction_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_transaction_totals(_tx(spark, tables_dir))


def flag_rule_agreement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flag_rule_agreement(_tx(spark, tables_dir))


def flag_transactions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flag_transactions(_tx(spark, tables_dir))


def deduplicate_transactions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """De-duplicate the landed transactions and write the result as a new table.

    The table is written under the session's shared checkpoint folder and read back, so the
    returned DataFrame is the written table, not a re-computation.
    """
    from ledgerlens.session import run_folder
    out = run_folder(spark, "deduplicate_transactions")
    deduplicate_transactions(_tx(spark, tables_dir)).write.parquet(out)
    return spark.read.parquet(out)


def duplicate_transaction_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_transaction_ids(_tx(spark, tables_dir))


def distinct_users_per_window_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_users_per_window_approx(_tx(spark, tables_dir))


def amount_percentiles_by_card_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return amount_percentiles_by_card_approx(_tx(spark, tables_dir))
