"""Settlement file loading: typed rows, rejects, per-file summaries, merges, exports.

The line transform is a per-row projection with no shuffle. The per-file jobs aggregate by file
name; duplicate-file detection fingerprints each file with order-aware 64-bit hashes summed as
exact decimals, groups files by fingerprint, and then confirms every group member line by line
against the group's first file, so the result is exact while only lines of candidate files move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.rounding import safe_money_sum
from ledgerlens.schemas import SETTLEMENT_COLUMNS, SETTLEMENTS
from ledgerlens.session import ensure_utc, reliable_checkpoint, run_folder
from ledgerlens.sources.settlement_files import (
    accepted_settlements, parse_settlement_lines, rejected_lines,
)
from ledgerlens.sources.sinks import join_text_files, mounted_path, read_landed
from ledgerlens.sources.tables import read_table

REASONS = ("header", "short_row", "bad_date")
CSV_HEADER = ",".join(SETTLEMENT_COLUMNS)


def settlement_file_summary(parsed: DataFrame) -> DataFrame:
    """Per file: lines read, accepted, rejected by reason, and settled net of accepted lines."""
    accepted = F.col("reject_reason").isNull()
    return parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(accepted).alias("accepted"),
        *[F.count_if(F.col("reject_reason") == r).alias(r) for r in REASONS],
        safe_money_sum(F.when(accepted & (F.col("settlement_status") == "SETTLED"),
                              F.col("net_amount"))).alias("net_settled"))


def merge_settlements(current: DataFrame, fresh: DataFrame) -> DataFrame:
    """One row per settlement id: the freshest accepted line if any, else a current-table row.

    ``fresh`` holds accepted lines with their ``file_name`` and ``line_number``; the greatest
    file name, then line number, wins. Both inputs are stacked with a priority and reduced by
    ``max_by``, a partial aggregate, so a heavily repeated id is reduced map-side.
    """
    row = F.struct(*SETTLEMENT_COLUMNS)
    stacked = (fresh.select("settlement_id", row.alias("row"),
                            F.struct(F.lit(1).alias("p"), F.col("file_name").alias("f"),
                                     F.col("line_number").alias("n")).alias("rank"))
                    .unionByName(current.select(
                        "settlement_id", row.alias("row"),
                        F.struct(F.lit(0).alias("p"), F.lit(None).cast("string").alias("f"),
                                 F.lit(None).cast("long").alias("n")).alias("rank"))))
    return (stacked.groupBy("settlement_id").agg(F.max_by("row", "rank").alias("row"))
                   .select("row.*"))


def _csv_field(c):
    """A CSV field: quoted, with quotes doubled, when it holds a comma, quote, CR or LF."""
    text = c.cast("string")
    needs = text.rlike('[,"\r\n]')
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(needs, quoted).otherwise(text), F.lit(""))


def settlement_csv_body(s: DataFrame) -> DataFrame:
    """One CSV line per settlement row, fields in the settlement file's order."""
    fields = []
    for field in SETTLEMENTS.fields:
        c = F.col(field.name)
        if field.name.endswith("_amount"):
            # Exact decimals: scale 2 as plain text, with a leading '-' when negative.
            fields.append(F.coalesce(c.cast("decimal(38,2)").cast("string"), F.lit("")))
        elif field.name == "settlement_date":
            fields.append(F.coalesce(F.date_format(c, "yyyy-MM-dd"), F.lit("")))
        else:
            fields.append(_csv_field(c))
    return s.select(F.concat_ws(",", *fields).alias("line"))


def export_settlements_csv(s: DataFrame, folder: str, staging: str) -> str:
    """Write the settlement table as one CSV file with a header into ``folder``.

    The lines are formatted by many tasks and written to ``staging``. On a mounted file system many
    tasks then join them into the one file. Other stores let a file have one writer only: there a single
    task streams the staged lines into the file, header first. If it is lost with its executor, it
    restarts from the staged lines, not from the source scan.
    """
    spark = s.sparkSession
    body = settlement_csv_body(s)
    mounted = [mounted_path(spark, path) for path in (staging, folder)]
    if all(mounted):
        body.write.mode("errorifexists").option("compression", "none").text(staging)
        join_text_files(spark, *mounted, CSV_HEADER + "\n")
        return folder
    body.write.mode("errorifexists").parquet(staging)
    lines = spark.read.parquet(staging)
    if lines.isEmpty():
        out = spark.range(1, numPartitions=1).select(F.lit(CSV_HEADER).alias("line"))
    else:  # the writing task itself puts the header before the first line that it writes
        first = F.monotonically_increasing_id() == 0
        out = lines.coalesce(1).select(
            F.when(first, F.concat(F.lit(CSV_HEADER + "\n"), "line")).otherwise(F.col("line"))
            .alias("line"))
    out.write.mode("errorifexists").text(folder)
    return folder


def duplicate_settlement_files(lines: DataFrame) -> DataFrame:
    """Files whose lines repeat another file exactly, each with its group's first file name."""
    h1 = F.xxhash64("line_number", "line").cast("decimal(38,0)")
    h2 = F.xxhash64("line", "line_number", F.lit("settlement-file")).cast("decimal(38,0)")
    prints = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"),
                                            F.sum(h1).alias("h1"), F.sum(h2).alias("h2"))
    groups = (prints.groupBy("lines", "h1", "h2")
                    .agg(F.min("file_name").alias("original_file"), F.count(F.lit(1)).alias("files"))
                    .where(F.col("files") >= 2))
    candidates = (prints.join(groups, ["lines", "h1", "h2"])
                        .where(F.col("file_name") != F.col("original_file"))
                        .select("file_name", "original_file", "lines"))
    mine = lines.join(candidates.select("file_name", "original_file"), "file_name")
    theirs = lines.select(F.col("file_name").alias("original_file"), "line_number",
                          F.col("line").alias("original_line"))
    differing = (mine.join(theirs, ["original_file", "line_number"], "left")
                     .where(~F.col("line").eqNullSafe(F.col("original_line")))
                     .select("file_name").distinct())
    return candidates.join(differing, "file_name", "left_anti")


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables_dir, "settlement_lines")


def load_settlements(lines: DataFrame, table: str, rejects: str) -> None:
    """Append accepted lines to the settlement table, by settlement date, and write the rejects.

    The parsed lines are checkpointed, so both outputs come from one parse.
    """
    parsed = reliable_checkpoint(parse_settlement_lines(lines))
    (accepted_settlements(parsed).withColumn("load_date", F.col("settlement_date"))
     .write.mode("append").partitionBy("load_date").parquet(table))
    rejected_lines(parsed).write.mode("append").parquet(rejects)


def settlement_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the settlement lines into a table and return it; the rejects lie beside it."""
    folder = run_folder(spark, "settlement_load")
    load_settlements(_lines(spark, tables_dir), f"{folder}/settlements", f"{folder}/rejects")
    return read_landed(spark, f"{folder}/settlements", SETTLEMENTS)


def settlement_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rejected_lines(parse_settlement_lines(_lines(spark, tables_dir)))


def settlement_file_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return settlement_file_summary(parse_settlement_lines(_lines(spark, tables_dir)))


def settlement_merge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the accepted lines into the settlement table and write the merged table."""
    fresh = accepted_settlements(parse_settlement_lines(_lines(spark, tables_dir)),
                                 "file_name", "line_number")
    merged = merge_settlements(read_table(spark, tables_dir, "settlements_daily"), fresh)
    out = run_folder(spark, "settlement_merge")
    merged.write.parquet(out)
    return spark.read.parquet(out)


def settlement_csv_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the settlement table as one CSV file and return the file's lines."""
    ensure_utc(spark)
    run = run_folder(spark, "settlement_csv_export")
    folder = export_settlements_csv(read_table(spark, tables_dir, "settlements_daily"),
                                    f"{run}/csv", f"{run}/lines")
    return spark.read.option("lineSep", "\n").text(folder).select(F.col("value").alias("line"))


def duplicate_settlement_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_settlement_files(_lines(spark, tables_dir))
