"""Following settlements over time, and finding the transactions of those that name an unknown one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.text import js_trim
from ledgerlens.functions.timestamps import utc_date
from ledgerlens.schemas import SETTLEMENT_COLUMNS
from ledgerlens.session import ensure_utc, reliable_checkpoint, run_folder
from ledgerlens.sources.settlement_files import accepted_settlements, parse_settlement_lines
from ledgerlens.sources.tables import read_table

SETTLE_DAYS = 7


def settlement_history(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """The periods in which each settlement had one status.

    ``fresh`` holds accepted file lines with ``file_name`` and ``line_number``. For each id and date the
    last line of the last file counts, or without one the greatest stored status. Rows without a date are
    left out. Copies are reduced to one status per date before an id's dates are put in order.
    """
    key = ["settlement_id", "settlement_date"]
    none = F.lit(None)
    # A null status ranks below every text, so it needs a rank of its own.
    status = F.struct(F.col("settlement_status").isNotNull().alias("given"), "settlement_status")
    rows = fresh.select(*key, F.struct(F.lit(1).alias("source"), F.col("file_name").alias("file"),
                                       F.col("line_number").alias("line"), status.alias("status"))
                        .alias("row")).unionByName(
        stored.select(*key, F.struct(F.lit(0).alias("source"), none.cast("string").alias("file"),
                                     none.cast("long").alias("line"), status.alias("status"))
                      .alias("row")))
    by_date = rows.where("settlement_date is not null").groupBy(*key).agg(F.max("row").alias("row"))
    dates = Window.partitionBy("settlement_id").orderBy("settlement_date")
    periods = Window.partitionBy("settlement_id").orderBy("valid_from")
    return (by_date.select(*key, F.col("row.status.settlement_status").alias("settlement_status"))
            .withColumn("first", F.row_number().over(dates) == 1)
            .withColumn("same", F.lag("settlement_status").over(dates).eqNullSafe(F.col("settlement_status")))
            .where("first or not same")
            .select("settlement_id", "settlement_status", F.col("settlement_date").alias("valid_from"))
            .withColumn("valid_to", F.lead("valid_from").over(periods)))


def settlement_match_suggestions(s: DataFrame, tx: DataFrame, settle_days: int = SETTLE_DAYS) -> DataFrame:
    """Settled rows whose transaction is unknown, with the number of transactions that fit and, if a
    single one fits no other settlement, its id.

    A transaction fits if no settlement names it, its amount, merchant and card network are the row's
    (white space around names and their case aside), and it settled within ``settle_days`` days. Settled
    rows are summed up per values and day before they meet transactions, so many equal rows never form
    pairs. Transactions are not repeated for the days on which they could settle: both sides meet by
    blocks of days, and only the few wanted days are listed under two blocks.

    The rows with an unknown transaction are used three times, and finding them shuffles all settled rows,
    so they are found once and checkpointed.
    """
    def name(column: str):
        return F.lower(js_trim(F.col(column))).alias(f"_{column}")

    def block(day):
        return F.floor(F.unix_date(day) / (settle_days + 1))

    values = ["_amount", "_merchant_name", "_card_type"]
    key = [*values, "_day"]
    open_rows = reliable_checkpoint(s.where("settlement_status = 'SETTLED'").join(
        tx.select("transaction_id"), "transaction_id", "left_anti").distinct().select(
            *SETTLEMENT_COLUMNS, F.col("settled_amount").alias("_amount"), name("merchant_name"),
            name("card_type"), F.col("settlement_date").alias("_day")))
    # A row of an id counts until the id's next one, so that an id fits a day only once.
    later = F.lead("_from").over(Window.partitionBy("transaction_id", *values).orderBy("_from"))
    free = tx.where("transaction_id is not null and timestamp is not null").join(
        s.select("transaction_id"), "transaction_id", "left_anti").select(
            "transaction_id", F.col("amount").alias("_amount"), name("merchant_name"), name("card_type"),
            utc_date(F.col("timestamp")).alias("_from")).select(
                "*", F.least(F.date_add("_from", settle_days), F.date_sub(later, 1)).alias("_until"),
                block(F.col("_from")).alias("_block"))
    blocks = F.array_distinct(F.array(block(F.date_sub("_day", settle_days)), block(F.col("_day"))))
    wanted = (open_rows.groupBy(*key).agg(F.min("settlement_id").alias("low"),
                                          F.max("settlement_id").alias("high"))
              .select("*", F.explode(blocks).alias("_block")))
    fits = free.join(wanted, [*values, "_block"]).where("_day between _from and _until")
    single = (fits.groupBy(F.col("transaction_id").alias("_only"))
              .agg((F.min("low") == F.max("high")).alias("_single")))
    fitting = fits.groupBy(*key).agg(F.count(F.lit(1)).alias("candidates"),
                                     F.min("transaction_id").alias("_only")).join(single, "_only")
    return (open_rows.join(fitting, key, "left")
            .select(*SETTLEMENT_COLUMNS, F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"),
                    F.when((F.col("candidates") == 1) & F.col("_single"), F.col("_only"))
                    .alias("suggested_transaction_id")))


def settlement_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the history of all stored and delivered settlements as a table and return it."""
    ensure_utc(spark)
    fresh = accepted_settlements(parse_settlement_lines(read_table(spark, tables_dir, "settlement_lines")),
                                 "file_name", "line_number")
    table = f"{run_folder(spark, 'settlement_history')}/history"
    settlement_history(read_table(spark, tables_dir, "settlements_daily"), fresh).write.parquet(table)
    return spark.read.parquet(table)


def settlement_match_suggestions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return settlement_match_suggestions(read_table(spark, tables_dir, "settlements_daily"),
                                        read_table(spark, tables_dir, "transactions_raw"))
