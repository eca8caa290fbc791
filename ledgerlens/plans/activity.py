"""Daily activity: stored summaries that answer any range of days, and each day's top merchants."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.rounding import safe_money_sum
from ledgerlens.functions.sketches import distinct_sketch, sketch_estimate
from ledgerlens.functions.timestamps import utc_date
from ledgerlens.operators.windows import UNKNOWN
from ledgerlens.session import ensure_utc, run_folder
from ledgerlens.sources.tables import read_table

SUMMARIES = ("transactions long, volume decimal(28,2), flagged long, users binary, merchants binary, "
             "event_date date")
PERIODS = (7, 30)
TOP_MERCHANTS = 10


def store_daily_summaries(tx: DataFrame, table: str) -> None:
    """Write one summary per UTC date of ``tx`` to ``table``, replacing stored ones of those dates.

    A summary holds exact totals and mergeable sketches of the day's users and merchants, so it has
    the same size however many rows the day has. Rows without a timestamp are left out.
    """
    days = tx.where("timestamp is not null").groupBy(utc_date(F.col("timestamp")).alias("event_date"))
    (days.agg(F.count(F.lit(1)).alias("transactions"), safe_money_sum(F.col("amount")).alias("volume"),
              F.count_if("is_flagged").alias("flagged"), distinct_sketch("user_id").alias("users"),
              distinct_sketch("merchant_name").alias("merchants"))
     .repartition("event_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("event_date").parquet(table))


def trailing_activity(summaries: DataFrame, periods: Sequence[int] = PERIODS) -> DataFrame:
    """Activity in the last ``periods`` days up to each day that has rows, from stored summaries.

    Each summary is sent to the periods that its day belongs to and merged there. Users and merchants
    are estimates; one who is active on several days of a period counts once.
    """
    ends = F.array(*[F.struct(F.lit(days).alias("days"), F.lit(back).alias("back"))
                     for days in periods for back in range(days)])
    return (summaries.select("*", F.inline(ends))
            .groupBy(F.date_add("event_date", F.col("back")).alias("period_end"), "days")
            .agg(F.sum("transactions").alias("transactions"),
                 safe_money_sum(F.col("volume")).alias("volume"), F.sum("flagged").alias("flagged"),
                 sketch_estimate(F.hll_union_agg("users")).alias("users"),
                 sketch_estimate(F.hll_union_agg("merchants")).alias("merchants"),
                 F.min("back").alias("back"))
            .where("back = 0").drop("back"))  # the period's last day has rows


def daily_top_merchants(tx: DataFrame, count: int = TOP_MERCHANTS) -> DataFrame:
    """The ``count`` merchants with the most transactions on each UTC date, ranked.

    The counts are exact: rows are added up per day and name before they move, and each task passes on
    only its best names of a day. Ties go by name; a null name is ``Unknown``.
    """
    per_name = tx.where("timestamp is not null").groupBy(
        utc_date(F.col("timestamp")).alias("event_date"),
        F.coalesce("merchant_name", F.lit(UNKNOWN)).alias("merchant_name")).agg(
            F.count(F.lit(1)).alias("transactions"))
    best = Window.partitionBy("event_date").orderBy(F.desc("transactions"), "merchant_name")
    return (per_name.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
            .select("event_date", "rank", "merchant_name", "transactions"))


DAILY_TOP_MERCHANTS_SQL = """
WITH counted AS (
  SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS event_date,
         COALESCE(merchant_name, 'Unknown') AS merchant_name, COUNT(*) AS transactions
  FROM transactions_raw WHERE "timestamp" IS NOT NULL GROUP BY ALL),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY event_date ORDER BY transactions DESC, merchant_name) AS rank
  FROM counted)
SELECT event_date, rank, merchant_name, transactions FROM ranked WHERE rank <= 10
"""


def trailing_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the landed transactions' daily summaries and report on them."""
    ensure_utc(spark)
    table = f"{run_folder(spark, 'trailing_activity')}/days"
    store_daily_summaries(read_table(spark, tables_dir, "transactions_raw"), table)
    return trailing_activity(spark.read.schema(SUMMARIES).parquet(table))


def daily_top_merchants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return daily_top_merchants(read_table(spark, tables_dir, "transactions_raw"))
