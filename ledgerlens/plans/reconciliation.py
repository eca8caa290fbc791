"""Reconciling settlements with streamed transactions.

Joins are on ``transaction_id``. Both sides are first reduced to one row per id (and per status or
date where the result needs it), so a repeated id never fans out into pairs: a settlement matched
by ``n`` transaction rows contributes ``n`` times its count and net, which is what the pairwise
join would give. After the reduction each id occurs once per side, so no id can skew the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.rounding import safe_money_sum
from ledgerlens.functions.timestamps import utc_date
from ledgerlens.schemas import SETTLEMENT_COLUMNS
from ledgerlens.session import ensure_utc
from ledgerlens.sources.tables import read_table

MATCHED = "MATCHED"
SETTLEMENT_ONLY = "SETTLEMENT_ONLY"
_ALL_S = ", ".join("s." + c for c in SETTLEMENT_COLUMNS)


def _transaction_ids(tx: DataFrame) -> DataFrame:
    """Rows per non-null transaction id."""
    return (tx.where(F.col("transaction_id").isNotNull())
              .groupBy("transaction_id").agg(F.count(F.lit(1)).alias("tx_rows")))


def reconciliation(s: DataFrame, tx: DataFrame) -> DataFrame:
    """Counts and net amounts of matched pairs and settlement-only rows, per settlement status."""
    per_id = (s.groupBy("transaction_id", "settlement_status")
               .agg(F.count(F.lit(1)).alias("rows"), F.sum("net_amount").alias("net")))
    joined = per_id.join(_transaction_ids(tx), "transaction_id", "left")
    matched = F.col("tx_rows").isNotNull()
    factor = F.coalesce(F.col("tx_rows"), F.lit(1))
    return (joined.groupBy(F.when(matched, F.lit(MATCHED)).otherwise(F.lit(SETTLEMENT_ONLY))
                           .alias("reconciliation_status"), "settlement_status")
                  .agg(F.sum(F.col("rows") * factor).cast("long").alias("count"),
                       safe_money_sum(F.col("net") * factor).alias("net_amount"))
                  .orderBy(F.asc_nulls_first("reconciliation_status"),
                           F.asc_nulls_first("settlement_status")))


def settlements_without_transaction(s: DataFrame, tx: DataFrame) -> DataFrame:
    """Settlement rows whose transaction id never appears in the stream."""
    ids = tx.where(F.col("transaction_id").isNotNull()).select("transaction_id").distinct()
    return s.join(ids, "transaction_id", "left_anti").select(*SETTLEMENT_COLUMNS)


SETTLEMENTS_WITHOUT_TRANSACTION_SQL = f"""
SELECT {_ALL_S} FROM settlements_daily s
WHERE NOT EXISTS (SELECT 1 FROM transactions_raw t WHERE t.transaction_id = s.transaction_id)
"""


def transactions_without_settlement(tx: DataFrame, s: DataFrame) -> DataFrame:
    """Streamed transaction ids that no settlement names, with copies and first timestamp."""
    ids = (tx.where(F.col("transaction_id").isNotNull())
             .groupBy("transaction_id")
             .agg(F.count(F.lit(1)).alias("copies"), F.min("timestamp").alias("first_timestamp")))
    settled = s.where(F.col("transaction_id").isNotNull()).select("transaction_id").distinct()
    return ids.join(settled, "transaction_id", "left_anti")


TRANSACTIONS_WITHOUT_SETTLEMENT_SQL = """
SELECT transaction_id, COUNT(*) AS copies, MIN("timestamp") AS first_timestamp
FROM transactions_raw t
WHERE transaction_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM settlements_daily s WHERE s.transaction_id = t.transaction_id)
GROUP BY transaction_id
"""


def reconciliation_amount_breaks(s: DataFrame, tx: DataFrame) -> DataFrame:
    """Settled rows paired with a streamed transaction of the same id whose amounts differ.

    One row per pair is the result itself; the transaction side is reduced to one row per id and
    amount, and each output row is repeated by the number of transaction copies it stands for, a
    stretch of copies at a time, so that no long array is held.
    """
    amounts = (tx.where(F.col("transaction_id").isNotNull())
                 .groupBy("transaction_id", F.col("amount").alias("transaction_amount"))
                 .agg(F.count(F.lit(1)).alias("_copies")))
    settled = s.where(F.col("settlement_status") == "SETTLED").select(
        "settlement_id", "transaction_id", "settled_amount")
    pairs = (settled.join(amounts, "transaction_id")
                    .where(~F.col("settled_amount").eqNullSafe(F.col("transaction_amount"))))
    stretch = 10_000
    return (pairs.withColumn("_from", F.explode(F.sequence(F.lit(1).cast("long"), "_copies",
                                                           F.lit(stretch).cast("long"))))
                 .withColumn("_copy", F.explode(F.sequence(
                     "_from", F.least("_copies", F.col("_from") + F.lit(stretch - 1)))))
                 .select("settlement_id", "transaction_id", "settled_amount", "transaction_amount",
                         (F.col("settled_amount") - F.col("transaction_amount"))
                         .cast("decimal(19,2)").alias("difference")))


RECONCILIATION_AMOUNT_BREAKS_SQL = """
SELECT s.settlement_id, s.transaction_id, s.settled_amount, t.amount AS transaction_amount,
       CAST(s.settled_amount - t.amount AS DECIMAL(19,2)) AS difference
FROM settlements_daily s JOIN transactions_raw t ON s.transaction_id = t.transaction_id
WHERE s.settlement_status = 'SETTLED' AND s.settled_amount IS DISTINCT FROM t.amount
"""


def merchant_reconciliation(tx: DataFrame, s: DataFrame) -> DataFrame:
    """Streamed volume against settled gross per merchant name found on either side.

    The two sides are stacked and aggregated once by name, which keeps a null name as its own row
    (an outer join would never match it) and needs a single shuffle.
    """
    zero = F.lit(0)
    none = F.lit(None).cast("decimal(18,2)")
    stream = tx.select("merchant_name", F.lit(1).alias("t"), F.col("amount").alias("tv"),
                       zero.alias("sc"), none.alias("sg"))
    settled = (s.where(F.col("settlement_status") == "SETTLED")
                .select("merchant_name", zero.alias("t"), none.alias("tv"), F.lit(1).alias("sc"),
                        F.col("settled_amount").alias("sg")))
    return (stream.unionByName(settled)
                  .groupBy("merchant_name")
                  .agg(F.sum("t").cast("long").alias("streamed_transactions"),
                       safe_money_sum(F.col("tv")).alias("streamed_volume"),
                       F.sum("sc").cast("long").alias("settlements"),
                       safe_money_sum(F.col("sg")).alias("settled_gross")))


MERCHANT_RECONCILIATION_SQL = """
WITH u AS (
  SELECT merchant_name, 1 AS t, amount AS tv, 0 AS sc, CAST(NULL AS DECIMAL(18,2)) AS sg
  FROM transactions_raw
  UNION ALL
  SELECT merchant_name, 0, NULL, 1, settled_amount FROM settlements_daily
  WHERE settlement_status = 'SETTLED')
SELECT merchant_name, CAST(SUM(t) AS BIGINT) AS streamed_transactions,
       CAST(SUM(tv) AS DECIMAL(28,2)) AS streamed_volume, CAST(SUM(sc) AS BIGINT) AS settlements,
       CAST(SUM(sg) AS DECIMAL(28,2)) AS settled_gross
FROM u GROUP BY merchant_name
"""


def settlement_lag_days(s: DataFrame, tx: DataFrame) -> DataFrame:
    """Distribution of days from a transaction's UTC event date to its settlement date."""
    s_days = (s.where(F.col("settlement_date").isNotNull() & F.col("transaction_id").isNotNull())
               .groupBy("transaction_id", "settlement_date").agg(F.count(F.lit(1)).alias("sn")))
    t_days = (tx.where(F.col("timestamp").isNotNull() & F.col("transaction_id").isNotNull())
                .groupBy("transaction_id", utc_date(F.col("timestamp")).alias("event_date"))
                .agg(F.count(F.lit(1)).alias("tn")))
    return (s_days.join(t_days, "transaction_id")
                  .groupBy(F.datediff("settlement_date", "event_date").cast("int").alias("lag_days"))
                  .agg(F.sum(F.col("sn") * F.col("tn")).cast("long").alias("pairs")))


SETTLEMENT_LAG_DAYS_SQL = """
SELECT CAST(s.settlement_date - CAST(timezone('UTC', t."timestamp") AS DATE) AS INTEGER) AS lag_days,
       COUNT(*) AS pairs
FROM settlements_daily s JOIN transactions_raw t ON s.transaction_id = t.transaction_id
WHERE s.settlement_date IS NOT NULL AND t."timestamp" IS NOT NULL
GROUP BY 1
"""


def _read(spark: SparkSession, tables_dir: str):
    ensure_utc(spark)
    return (read_table(spark, tables_dir, "settlements_daily"),
            read_table(spark, tables_dir, "transactions_raw"))


def reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    s, tx = _read(spark, tables_dir)
    return reconciliation(s, tx)


def settlements_without_transaction_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    s, tx = _read(spark, tables_dir)
    return settlements_without_transaction(s, tx)


def transactions_without_settlement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    s, tx = _read(spark, tables_dir)
    return transactions_without_settlement(tx, s)


def reconciliation_amount_breaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    s, tx = _read(spark, tables_dir)
    return reconciliation_amount_breaks(s, tx)


def merchant_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    s, tx = _read(spark, tables_dir)
    return merchant_reconciliation(tx, s)


def settlement_lag_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    s, tx = _read(spark, tables_dir)
    return settlement_lag_days(s, tx)
