from collections import Counter

import pytest

from ledgerlens.plans import ingest as ig
from ledgerlens.plans import loads as ld
from ledgerlens.sources.tables import read_table
from tests import brute
from tests.compare import norm, rows_of

TX_ORDER = ("transaction_id", "user_id", "amount", "currency", "merchant_name",
            "merchant_category", "card_type", "transaction_type", "is_flagged", "timestamp")


def _norm_row(values):
    return tuple(norm(v) for v in values)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_ingest_and_dead_letters_match_python_rules(spark, request, folder):
    tables = request.getfixturevalue(folder)
    messages = read_table(spark, tables, "tx_messages").select("message_id", "data").collect()
    want_ok, want_bad = Counter(), Counter()
    for m in messages:
        reason, row = brute.decode(bytes(m.data))
        if reason:
            want_bad[(m.message_id, reason)] += 1
        else:
            want_ok[_norm_row(row[k] for k in TX_ORDER)] += 1
    got_ok = Counter(rows_of(ig.transaction_ingest_job(spark, tables)))
    got_bad = Counter((r.message_id, r.reject_reason)
                      for r in ig.transaction_dead_letters_job(spark, tables).collect())
    assert got_bad == want_bad
    assert got_ok == want_ok
    assert sum(got_ok.values()) + sum(got_bad.values()) == len(messages)


def test_outcome_counts_cover_every_message(spark, odd):
    rows = {r.outcome: r for r in ig.ingest_outcome_counts_job(spark, odd).collect()}
    assert set(rows) == {"accepted", "bad_utf8", "bad_json", "bad_timestamp"}
    total = read_table(spark, odd, "tx_messages").count()
    assert sum(r.messages for r in rows.values()) == total


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_settlement_load_matches_python_rules(spark, request, folder):
    tables = request.getfixturevalue(folder)
    lines = read_table(spark, tables, "settlement_lines").collect()
    want_ok, want_bad = Counter(), Counter()
    for ln in lines:
        reason, row = brute.parse_line(ln.line)
        if reason:
            want_bad[(ln.file_name, ln.line_number, reason)] += 1
        else:
            want_ok[_norm_row(row)] += 1
    got_ok = Counter(rows_of(ld.settlement_load_job(spark, tables)))
    got_bad = Counter((r.file_name, r.line_number, r.reject_reason)
                      for r in ld.settlement_rejects_job(spark, tables).collect())
    assert got_bad == want_bad
    assert got_ok == want_ok


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_settlement_csv_export_round_trips(spark, request, folder):
    import csv
    import glob
    import io
    import os

    tables = request.getfixturevalue(folder)
    lines = [r.line for r in ld.settlement_csv_export_job(spark, tables).collect()]
    assert lines.count(ld.CSV_HEADER) == 1
    # The single output file must start with the header.
    written = glob.glob(f"{spark.conf.get('spark.checkpoint.dir')}/ledgerlens/"
                        "settlement_csv_export/*/csv/part-*")
    newest = max(written, key=os.path.getmtime)
    with open(newest, encoding="utf-8", newline="") as f:
        text = f.read()
    assert text.startswith(ld.CSV_HEADER + "\n")
    parsed = list(csv.reader(io.StringIO(text)))
    assert parsed[0] == ld.CSV_HEADER.split(",")
    got = Counter(tuple(r) for r in parsed[1:])

    def field(v):
        if v is None:
            return ""
        if hasattr(v, "quantize"):
            return f"{v:.2f}"
        if hasattr(v, "isoformat"):
            return v.isoformat()
        return str(v)

    table = read_table(spark, tables, "settlements_daily").collect()
    want = Counter(tuple(field(v) for v in row) for row in table)
    assert got == want
    assert len(parsed) - 1 == len(table)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_outcome_counts_match_python_rules(spark, request, folder):
    tables = request.getfixturevalue(folder)
    messages, ids = Counter(), {o: set() for o in ig.OUTCOMES}
    for m in read_table(spark, tables, "tx_messages").select("message_id", "data").collect():
        outcome = brute.decode(bytes(m.data))[0] or "accepted"
        messages[outcome] += 1
        if m.message_id is not None:
            ids[outcome].add(m.message_id)
    got = {r.outcome: (r.messages, r.message_ids)
           for r in ig.ingest_outcome_counts_job(spark, tables).collect()}
    assert got == {o: (messages[o], len(ids[o])) for o in ig.OUTCOMES}
