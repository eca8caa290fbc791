"""Event-time windows and the fraud-window summary.

The summary needs two arg-maxes with different groupings (top merchant by count, top card by
amount). Each transaction becomes two tally rows, one per dimension, which are aggregated by
window, dimension and key (map-side partial aggregation keeps a hot merchant to one row per task),
then by window. Both levels are ordinary aggregations, so the same plan runs on a stream with a
watermark, where ranking window functions are unavailable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.rounding import binary_round
from ledgerlens.operators.ranking import top_key

DEFAULT_DURATION = "5 minutes"
DEFAULT_THRESHOLD = 10.0
UNKNOWN = "Unknown"
HIGH_RISK = "HIGH_RISK"
NORMAL = "NORMAL"


def risk_level(rate: Column, threshold: float = DEFAULT_THRESHOLD) -> Column:
    """HIGH_RISK when the (already rounded) rate reaches the threshold, else NORMAL."""
    return F.when(rate >= F.lit(threshold), F.lit(HIGH_RISK)).otherwise(F.lit(NORMAL))


def fraud_rate(flagged: Column, total: Column) -> Column:
    """flagged / total x 100 in binary double, rounded half-even on its binary value."""
    return binary_round(flagged.cast("double") / total.cast("double") * F.lit(100.0), 2)


def window_tallies(tx: DataFrame, duration: str = DEFAULT_DURATION) -> DataFrame:
    """Per window, dimension (merchant ``m`` or card ``c``) and key: rows, volume, flagged rows
    and flagged volume. Missing keys read as ``Unknown``, a null amount as 0, a null flag as false.
    """
    base = tx.where(F.col("timestamp").isNotNull()).select(
        F.window("timestamp", duration).alias("window"),
        F.coalesce("merchant_name", F.lit(UNKNOWN)).alias("merchant"),
        F.coalesce("card_type", F.lit(UNKNOWN)).alias("card"),
        F.coalesce("amount", F.lit(0).cast("decimal(18,2)")).alias("amount"),
        F.coalesce("is_flagged", F.lit(False)).alias("flag"),
    )
    rows = base.select(
        "window", "amount", "flag",
        F.inline(F.array(
            F.struct(F.lit("m").alias("dim"), F.col("merchant").alias("key")),
            F.struct(F.lit("c").alias("dim"), F.col("card").alias("key")),
        )),
    )
    return rows.groupBy("window", "dim", "key").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("amount").alias("volume"),
        F.count_if("flag").alias("flagged"),
        F.sum(F.when(F.col("flag"), F.col("amount")).otherwise(F.lit(0))).alias("flagged_volume"),
    )


def summarise_windows(tallies: DataFrame, duration: str = DEFAULT_DURATION,
                      threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Second level of the summary: one row per window with the columns of the fraud window table.

    Grouping by ``window(window, duration)`` re-derives the same window from the first level's
    window column, which keeps the event-time watermark in force on a stream.
    """
    m = F.col("dim") == "m"
    c = F.col("dim") == "c"
    agg = tallies.groupBy(F.window("window", duration).alias("w")).agg(
        F.sum(F.when(m, F.col("n"))).alias("total_transactions"),
        F.sum(F.when(m, F.col("volume"))).alias("total_volume"),
        F.sum(F.when(m, F.col("flagged"))).alias("flagged_transactions"),
        F.sum(F.when(m, F.col("flagged_volume"))).alias("flagged_volume"),
        top_key(F.when(m, F.col("key")), F.when(m, F.col("n"))).alias("top_merchant"),
        top_key(F.when(c, F.col("key")), F.when(c, F.col("volume"))).alias("top_card_type"),
    )
    rate = fraud_rate(F.col("flagged_transactions"), F.col("total_transactions"))
    return agg.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        F.col("total_transactions").cast("long").alias("total_transactions"),
        F.col("total_volume").cast("decimal(28,2)").alias("total_volume"),
        F.col("flagged_transactions").cast("long").alias("flagged_transactions"),
        F.col("flagged_volume").cast("decimal(28,2)").alias("flagged_volume"),
        rate.alias("fraud_rate_pct"),
        risk_level(rate, threshold).alias("risk_level"),
        F.col("top_merchant"),
        F.col("top_card_type"),
    )


def fraud_windows(tx: DataFrame, duration: str = DEFAULT_DURATION,
                  threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Summarise transactions in tumbling, epoch-aligned, half-open event-time windows.

    One row per window that holds a transaction (rows with a null timestamp are left out):
    counts, volumes, the fraud rate by count, the risk level, the top merchant by rows and the top
    card network by amount. Works on a batch DataFrame and on a watermarked stream.
    """
    return summarise_windows(window_tallies(tx, duration), duration, threshold)


def dimension_tallies(tx: DataFrame, dimension: str, duration: str = DEFAULT_DURATION) -> DataFrame:
    """Rows and volume per window and value of ``dimension`` (null read as ``Unknown``)."""
    base = tx.where(F.col("timestamp").isNotNull())
    agg = base.groupBy(
        F.window("timestamp", duration).alias("w"),
        F.coalesce(F.col(dimension), F.lit(UNKNOWN)).alias(dimension),
    ).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum(F.coalesce("amount", F.lit(0).cast("decimal(18,2)"))).alias("volume"),
    )
    return agg.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        dimension, "transactions", F.col("volume").cast("decimal(28,2)").alias("volume"),
    )
