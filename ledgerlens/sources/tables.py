"""Reading the payment tables from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.schemas import TABLE_SCHEMAS


# By default a file stream skips files much older than the newest one; a hundred years is no limit.
ANY_AGE = "36500d"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one table, file by file, with its declared schema.

    The path is given as a glob so that a table stored as a single file or as a folder of part
    files both work as a file stream source. Files are taken whatever their modification time.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_path(tables_dir, name) + "*")
