"""Batch jobs. Each job is a DataFrame function plus a ``*_job(spark, tables_dir)`` entry point
that reads the tables it needs from a folder of Parquet tables and returns the result."""
