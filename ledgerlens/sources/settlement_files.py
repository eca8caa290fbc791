"""Settlement CSV files: splitting lines into typed settlement rows, setting bad lines aside.

The line transform follows the batch loader's rules. A line is split at every comma, keeping
empty fields; quotes mean nothing, so a quoted merchant name with a comma spills into the next
field. A line is rejected with the first reason that applies:

* ``header``    its first field, untrimmed, is exactly ``settlement_id`` (wherever it occurs)
* ``short_row`` it has fewer than ten fields (an empty line has one)
* ``bad_date``  the trimmed seventh field is not ``YYYY-M-D`` naming a real calendar date

Accepted lines keep fields one to ten: the text fields are trimmed of white space and only the
status is upper-cased; amounts are the leading number of the field (0 when there is none, null
for an infinity), rounded half-up to cents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.text import js_trim, leading_number_text, to_thousandths
from ledgerlens.schemas import SETTLEMENT_COLUMNS

HEADER_FIELD = "settlement_id"
FIELD_COUNT = 10
BYTE_ORDER_MARK = "\ufeff"
DATE_SHAPE = r"^(\d{4}-\d{1,2}-\d{1,2})$"


def _amount(text):
    """JavaScript ``parseFloat(field) || 0`` kept as an exact decimal, rounded half-up to cents.

    ``text`` is the field's leading number.
    """
    as_double = text.try_cast("double")
    return (F.when(as_double.isNull() | (as_double == 0.0), F.lit(0).cast("decimal(18,2)"))
             .when(F.abs(as_double) == float("inf"), F.lit(None).cast("decimal(18,2)"))
             .otherwise(to_thousandths(text).try_cast("decimal(18,2)")))


def _date(field):
    return F.regexp_extract(js_trim(field), DATE_SHAPE, 1).try_cast("date")


def parse_settlement_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the ten settlement columns and ``reject_reason`` (null when accepted) to each line.

    What later expressions use more than once is a column of its own first: the fields, the text of each
    amount and the date. So each is worked out once per line, and the generated code stays small enough
    for Java to compile it.
    """
    fields = F.split(F.col(line_col), ",", -1)
    df = lines.withColumn("_f", fields)

    def field(i: int):
        return F.try_element_at(F.col("_f"), F.lit(i + 1))

    amounts = {"_settled": 2, "_fee": 3, "_net": 4}
    df = df.withColumns({name: leading_number_text(field(i)) for name, i in amounts.items()})
    reason = (F.when(field(0) == HEADER_FIELD, F.lit("header"))
               .when(F.size("_f") < FIELD_COUNT, F.lit("short_row"))
               .when(F.col("settlement_date").isNull(), F.lit("bad_date")))
    parsed = {
        "settlement_id": js_trim(field(0)),
        "transaction_id": js_trim(field(1)),
        "settled_amount": _amount(F.col("_settled")),
        "fee_amount": _amount(F.col("_fee")),
        "net_amount": _amount(F.col("_net")),
        "settlement_status": F.upper(js_trim(field(5))),
        "settlement_date": _date(field(6)),
        "bank_reference": js_trim(field(7)),
        "merchant_name": js_trim(field(8)),
        "card_type": js_trim(field(9)),
    }
    return df.withColumns(parsed).withColumn("reject_reason", reason).drop("_f", *amounts)


def accepted_settlements(parsed: DataFrame, *keep: str) -> DataFrame:
    """Typed settlement rows of the accepted lines, with the required ids checked not null."""
    rows = parsed.where(F.col("reject_reason").isNull())
    rows = rows.where(F.col("settlement_id").isNotNull() & F.col("transaction_id").isNotNull())
    return rows.select(*SETTLEMENT_COLUMNS, *keep)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    return (parsed.where(F.col("reject_reason").isNotNull())
                  .select("file_name", "line_number", "line", "reject_reason"))


def raw_lines(files: DataFrame) -> DataFrame:
    """Lines of text files, read with ``\\n`` as line end, with what ``number_lines`` needs.

    A carriage return stays at the end of the line, as the line rules expect.
    """
    return files.select(F.col("_metadata.file_name").alias("file_name"),
                        F.col("_metadata.file_size").alias("_size"),
                        F.col("_metadata.file_block_start").alias("_block"),
                        F.col("value").alias("line"))


def number_lines(raw: DataFrame) -> DataFrame:
    """``file_name, line_number, line`` of whole files, with the byte-order marks they begin with.

    Rows keep their order within an input split, and the lines of earlier splits of the same file
    come from a small per-split count, so no file passes through a single task. The count and the join
    both use the lines as dealt out by split, so the files are read once.

    Spark's text reader drops a file's byte-order mark, but the header rule compares the untrimmed
    first field, so the mark is put back. Lines and their ends make up the whole file, except that
    the last end may be missing; a file with two or three bytes more began with a mark.
    """
    split = ["file_name", "_block", "_size"]
    rows = raw.withColumn("_pos", F.monotonically_increasing_id()).repartition(*split)
    splits = (rows.groupBy(*split)
                  .agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"),
                       F.sum(F.octet_length("line") + F.lit(1).cast("long")).alias("_bytes")))
    whole = Window.partitionBy("file_name")
    earlier = whole.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(
        *split, "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
        (F.col("_size") - F.sum("_bytes").over(whole)).isin(2, 3).alias("_marked"))
    number = F.col("_pos") - F.col("_first") + F.col("_before") + 1
    return rows.join(splits, split, "left").select(
        "file_name", number.cast("long").alias("line_number"),
        F.when(F.col("_marked") & (number == 1), F.concat(F.lit(BYTE_ORDER_MARK), "line"))
        .otherwise(F.col("line")).alias("line"))


def read_settlement_files(spark: SparkSession, path: str) -> DataFrame:
    """Read settlement CSV files as ``(file_name, line_number, line)`` rows."""
    return number_lines(raw_lines(spark.read.option("lineSep", "\n").text(path)))
