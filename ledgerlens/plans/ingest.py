"""Transaction message ingest and the jobs built on the parsed messages.

Ingest is a per-row projection (parse, validate, type) with no shuffle, so it scales with the
number of tasks. The jobs below reuse ``decode_messages`` so that batch and streaming ingest, the
dead-letter output and the monitoring counts all apply the same rules.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.rounding import safe_money_sum
from ledgerlens.functions.timestamps import window_floor
from ledgerlens.operators.windows import fraud_windows
from ledgerlens.schemas import FRAUD_WINDOWS, MESSAGE_REJECTS, TRANSACTIONS
from ledgerlens.session import ensure_utc, reliable_checkpoint, run_folder
from ledgerlens.sources.messages import (
    REJECT_REASONS, accepted_rows, accepted_transactions, dead_letters, decode_messages,
    encode_messages, rows_where,
)
from ledgerlens.sources.sinks import (
    append_to_table, create_empty_table, require_table,
)
from ledgerlens.sources.tables import read_table

ACCEPTED = "accepted"
OUTCOMES = (ACCEPTED, *REJECT_REASONS)
WATERMARK_DELAY_SECONDS = 60
WINDOW_SECONDS = 300


def ingest_outcome_counts(decoded: DataFrame) -> DataFrame:
    """Messages and distinct message ids per ingest outcome; all four outcomes always appear.

    Messages are first counted per outcome and message id, a partial aggregate that collapses
    redelivered copies map-side; the four outcomes' totals are then one small global aggregate,
    so no row is expanded per distinct count.
    """
    outcome = F.coalesce(F.col("reject_reason"), F.lit(ACCEPTED))
    per_id = decoded.groupBy(outcome.alias("outcome"), "message_id").agg(
        F.count(F.lit(1)).alias("n"))
    agg = per_id.agg(*[
        expr for name in OUTCOMES for expr in (
            F.coalesce(F.sum(F.when(F.col("outcome") == name, F.col("n"))), F.lit(0))
            .alias(f"{name}__messages"),
            F.count_if((F.col("outcome") == name) & F.col("message_id").isNotNull())
            .alias(f"{name}__ids"))])
    stacked = F.inline(F.array(*[
        F.struct(F.lit(name).alias("outcome"),
                 F.col(f"{name}__messages").cast("long").alias("messages"),
                 F.col(f"{name}__ids").cast("long").alias("message_ids"))
        for name in OUTCOMES]))
    return agg.select(stacked)


def message_event_times(decoded: DataFrame, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Accepted messages with event time, five-minute window start and publish delay."""
    ok = accepted_rows(decoded, "message_id", "publish_time", "timestamp")
    delay = (F.unix_micros("publish_time") - F.unix_micros("timestamp")).cast("double") / 1e6
    return ok.select("message_id", "publish_time", F.col("timestamp").alias("event_time"),
                     window_floor(F.col("timestamp"), window_seconds).alias("window_start"),
                     delay.alias("publish_delay_seconds"))


def _earlier_maxima(per_us: DataFrame) -> DataFrame:
    """For each distinct publish microsecond ``pub_us`` with maximum event time ``m``: ``before``,
    the greatest ``m`` over all strictly earlier publish microseconds (null when none).

    The running maximum is taken in three levels so that no task holds more than a bounded slice:
    over hours (one row per hour of the span, in one ordered window), over the seconds of each
    hour (at most 3,600 rows per partition) and over the microseconds of each second (at most one
    million rows per partition, however many messages share them).
    """
    second, hour = 1_000_000, 3_600_000_000
    per_us = per_us.withColumns({
        "sec": F.col("pub_us") - F.pmod(F.col("pub_us"), F.lit(second)),
        "hour": F.col("pub_us") - F.pmod(F.col("pub_us"), F.lit(hour))})
    per_sec = per_us.groupBy("hour", "sec").agg(F.max("m").alias("m"))
    per_hour = per_sec.groupBy("hour").agg(F.max("m").alias("m"))

    def earlier(*partition: str, order: str):
        spec = Window.partitionBy(*partition).orderBy(order) if partition else Window.orderBy(order)
        return F.max("m").over(spec.rowsBetween(Window.unboundedPreceding, -1))

    hours = per_hour.select("hour", earlier(order="hour").alias("carry_h"))
    seconds = per_sec.select("sec", earlier("hour", order="sec").alias("carry_s"))
    micros = per_us.select("pub_us", "sec", "hour", earlier("sec", order="pub_us").alias("carry_u"))
    return (micros.join(seconds, "sec", "left").join(hours, "hour", "left")
                  .select("pub_us", F.greatest("carry_u", "carry_s", "carry_h").alias("before")))


def judge_by_watermark(accepted: DataFrame, delay_seconds: int, window_seconds: int,
                       earlier: DataFrame | None = None) -> DataFrame:
    """The accepted messages with ``window_start``, ``watermark`` and ``late`` as new columns.

    A message's watermark is the greatest event time among accepted messages published strictly
    earlier, minus the delay; it is late if that had closed its window. ``accepted`` holds publish and
    event time as microseconds in ``pub_us`` and ``ev_us``. ``earlier`` may add greatest event times
    ``m`` per ``pub_us`` from before.
    """
    marks = accepted.groupBy("pub_us").agg(F.max("ev_us").alias("m"))
    if earlier is not None:
        marks = marks.unionByName(earlier).groupBy("pub_us").agg(F.max("m").alias("m"))
    width = window_seconds * 1_000_000
    start = F.col("ev_us") - F.pmod(F.col("ev_us"), F.lit(width))
    watermark = F.col("before") - F.lit(delay_seconds * 1_000_000)
    return (accepted.join(_earlier_maxima(marks), "pub_us")
                    .withColumns({"window_start": F.timestamp_micros(start),
                                  "watermark": F.timestamp_micros(watermark),
                                  "late": F.coalesce(start + F.lit(width) <= watermark, F.lit(False))}))


def late_messages(decoded: DataFrame, delay_seconds: int = WATERMARK_DELAY_SECONDS,
                  window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Accepted messages whose five-minute window the stream's watermark had already closed.

    Messages are first reduced to one row per distinct publish microsecond, the running maximum is
    taken over those rows in levels, and the watermarks are joined back to the messages on the
    publish microsecond. The accepted rows are used twice, so their five narrow columns are
    checkpointed once rather than decoding the messages twice.
    """
    ok = reliable_checkpoint(
        accepted_rows(decoded, "message_id", "publish_time", "timestamp")
        .select("message_id", "publish_time", F.col("timestamp").alias("event_time"),
                F.unix_micros("publish_time").alias("pub_us"),
                F.unix_micros("timestamp").alias("ev_us")))
    return judge_by_watermark(ok, delay_seconds, window_seconds).where("late").select(
        "message_id", "publish_time", "event_time", "window_start", "watermark")


def transaction_totals(tx: DataFrame, decoded: DataFrame) -> DataFrame:
    """Headline totals of the landed stream plus the dead-letter count of the message feed.

    Both inputs are stacked into one aggregation, so the single output row needs no join. Totals per
    merchant and card network come first; distinct names are then counted over that small result.
    """
    none_s = F.lit(None).cast("string")
    stream = tx.select(F.lit(1).alias("row"), "amount",
                       F.coalesce("is_flagged", F.lit(False)).alias("flag"),
                       "merchant_name", "card_type", F.lit(0).alias("dead"))
    rejected = rows_where(decoded, F.col("reject_reason").isNotNull(), "message_id").select(
        F.lit(0).alias("row"), F.lit(None).cast("decimal(18,2)").alias("amount"),
        F.lit(False).alias("flag"), none_s.alias("merchant_name"), none_s.alias("card_type"),
        F.lit(1).alias("dead"))
    per_name = stream.unionByName(rejected).groupBy("merchant_name", "card_type").agg(
        F.sum("row").alias("row"), F.sum("amount").alias("amount"),
        F.count_if("flag").alias("flag"), F.sum("dead").alias("dead"))
    return per_name.agg(
        F.sum("row").cast("long").alias("total_transactions"),
        safe_money_sum(F.col("amount")).alias("total_volume"),
        F.coalesce(F.sum("flag"), F.lit(0)).cast("long").alias("flagged_transactions"),
        F.sum("dead").cast("long").alias("dead_letters"),
        F.count_distinct("merchant_name").alias("merchants"),
        F.count_distinct("card_type").alias("card_types"))


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return decode_messages(read_table(spark, tables_dir, "tx_messages"))


def transaction_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the captured messages as typed transaction rows and return the table.

    Both tables are created empty first, standing for the warehouse's; the rejected messages lie in
    the dead-letter table beside the transactions.
    """
    return spark.read.parquet(land_captured_messages(spark, tables_dir, "transaction_ingest"))


def land_captured_messages(spark: SparkSession, tables_dir: str, job: str) -> str:
    """Lands all captured messages in new tables; returns the path of the transactions."""
    folder = run_folder(spark, job)
    path = create_empty_table(spark, f"{folder}/transactions_raw", TRANSACTIONS)
    letters = create_empty_table(spark, f"{folder}/dead_letters", MESSAGE_REJECTS)
    land_messages(_messages(spark, tables_dir), path, letters)
    return path


def transaction_dead_letters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dead_letters(_messages(spark, tables_dir))


def ingest_outcome_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_outcome_counts(_messages(spark, tables_dir))


def message_event_times_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return message_event_times(_messages(spark, tables_dir))


def late_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_messages(_messages(spark, tables_dir))


def transaction_message_encode_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return encode_messages(read_table(spark, tables_dir, "transactions_raw"))


def transaction_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return transaction_totals(read_table(spark, tables_dir, "transactions_raw"),
                              _messages(spark, tables_dir))


def land_messages(decoded: DataFrame, transactions_path: str, dead_letter_path: str) -> None:
    """Append accepted rows to the transactions table and rejects to the dead-letter table.

    The decoded messages are checkpointed, so both outputs come from one decode.
    """
    require_table(decoded.sparkSession, transactions_path)
    decoded = reliable_checkpoint(decoded)
    append_to_table(accepted_transactions(decoded), transactions_path)
    append_to_table(dead_letters(decoded), dead_letter_path)


def fraud_windows_from_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The end-to-end fraud job on raw messages: parse, stamp event time, summarise, append.

    The fraud window table is created empty first, standing for the existing warehouse table,
    and the windows are appended to it. Messages that can't be read go to a dead-letter table.
    """
    table = create_empty_table(spark, run_folder(spark, "fraud_windows_from_messages") + "/fw",
                               FRAUD_WINDOWS)
    landed = land_captured_messages(spark, tables_dir, "fraud_windows_from_messages")
    windows = fraud_windows(spark.read.parquet(landed))
    append_to_table(windows, table)
    return spark.read.schema(FRAUD_WINDOWS).parquet(table)
