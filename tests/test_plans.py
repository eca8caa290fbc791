"""Physical plan checks over every batch job: no nested-loop or cartesian joins, no Python
evaluation, and column pruning down to the Parquet scans."""

import inspect
import re

import pytest

from ledgerlens.plans import (
    audit, fraud, ingest, loads, reconciliation, settlements, transactions,
)
from ledgerlens.schemas import MESSAGES, SETTLEMENT_LINES
from ledgerlens.sources.messages import decode_messages
from ledgerlens.sources.settlement_files import parse_settlement_lines, read_settlement_files

# Jobs that write an output table as part of their work; the rest only build a plan.
WRITING_JOBS = {"fraud_windows_from_messages_job", "settlement_merge_job",
                "settlement_csv_export_job"}

BATCH_JOBS = [
    fn for module in (audit, fraud, ingest, loads, reconciliation, settlements, transactions)
    for name, fn in inspect.getmembers(module, inspect.isfunction)
    if name.endswith("_job") and fn.__module__ == module.__name__ and name not in WRITING_JOBS
]

FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython",
             "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[fn.__name__ for fn in BATCH_JOBS])
def test_plan_has_no_nested_loops_or_python(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for node in FORBIDDEN:
        assert node not in plan, f"{job.__name__} plans a {node}"


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[fn.__name__ for fn in BATCH_JOBS])
def test_transaction_scans_read_only_needed_columns(spark, sf001, job):
    """A scan of transactions_raw never reads the full ten-column schema unless the job outputs
    whole transaction rows."""
    plan = _plan(job(spark, sf001))
    for schema in re.findall(r"transactions_raw\.parquet.*?ReadSchema: struct<([^>]*)>", plan):
        columns = [c.split(":")[0] for c in schema.split(",")]
        whole_rows = job.__name__ in {
            "deduplicate_transactions_job", "duplicate_transaction_ids_job",
            "transaction_message_encode_job", "flag_transactions_job", "enrich_merchants_job",
            "transactions_without_settlement_job", "high_risk_window_transactions_job"}
        assert whole_rows or len(columns) < 10, f"{job.__name__} reads {columns}"


@pytest.mark.parametrize("parse, schema", [(parse_settlement_lines, SETTLEMENT_LINES),
                                           (decode_messages, MESSAGES)])
def test_java_compiles_the_code_generated_for_parsing(spark, parse, schema):
    """Methods over 8,000 bytes stay interpreted, which takes many times the CPU."""
    rows = spark.createDataFrame([(None,) * len(schema)], schema)
    plan = parse(rows)._jdf.queryExecution().executedPlan()
    code = getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package").codegenString(plan)
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", code)]
    assert sizes and max(sizes) <= 8000


def test_numbering_lines_reads_settlement_files_once(spark, tmp_path):
    """Also a file without a line, one without a last line end, and one that begins with a byte-order mark."""
    for name, data in {"a": b"", "b": b"x\n\ny", "c": b"\xef\xbb\xbfx\r\ny\n"}.items():
        (tmp_path / name).write_bytes(data)
    lines = read_settlement_files(spark, str(tmp_path))
    assert sorted(map(tuple, lines.collect())) == [
        ("b", 1, "x"), ("b", 2, ""), ("b", 3, "y"), ("c", 1, "\ufeffx\r"), ("c", 2, "y")]
    assert _plan(lines).split("== Initial Plan ==")[0].count("FileScan text") == 1
