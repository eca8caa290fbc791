"""Card-payment analytics on Spark.

The package turns raw transaction messages and settlement CSV lines into typed tables, summarises
fraud risk in event-time windows, and reports on settlements, fees, merchants, data quality and
the reconciliation of streamed transactions with settled ones. Every job is a DataFrame-to-DataFrame
function built from Spark SQL expressions, so the same code runs on a laptop and on a cluster, and
the window and ingest code runs unchanged on batch and streaming input.

Layout:

* ``sources``   reading tables, decoding transaction messages, parsing settlement lines, sinks
* ``functions`` column expressions: rounding rules, text trimming, timestamps, JSON truthiness
* ``operators`` reusable building blocks: event-time windows, range counting, duplicate tallies
* ``plans``     the batch jobs (reports, checks, loads), each with a ``*_job(spark, tables_dir)`` entry
* ``streaming`` the Structured Streaming jobs with checkpointed, exactly-once file sinks
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
