"""Settlement merge, duplicate-file detection and message encoding checked by brute force and
by exact round trips."""

import json
from collections import Counter, defaultdict

import pytest

from ledgerlens.plans import ingest as ig
from ledgerlens.plans import loads as ld
from ledgerlens.schemas import SETTLEMENT_COLUMNS, TRANSACTION_COLUMNS
from ledgerlens.sources.messages import accepted_transactions, decode_messages
from ledgerlens.sources.tables import read_table
from tests import brute
from tests.compare import norm, rows_of


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_settlement_merge_keeps_the_newest_line_per_id(spark, request, folder):
    tables = request.getfixturevalue(folder)
    newest = {}
    for ln in read_table(spark, tables, "settlement_lines").collect():
        reason, row = brute.parse_line(ln.line)
        if reason is None:
            rank = (ln.file_name, ln.line_number)
            if row[0] not in newest or rank > newest[row[0]][0]:
                newest[row[0]] = (rank, row)
    current = defaultdict(set)
    for r in read_table(spark, tables, "settlements_daily").collect():
        current[r.settlement_id].add(norm(tuple(r)))
    got = rows_of(ld.settlement_merge_job(spark, tables))
    ids = [r[0] for r in got]
    assert len(ids) == len(set(ids))
    assert set(ids) == set(newest) | set(current)
    for r in got:
        if r[0] in newest:
            assert r == norm(newest[r[0]][1])
        else:
            assert r in current[r[0]]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_duplicate_settlement_files_match_brute_force(spark, request, folder):
    tables = request.getfixturevalue(folder)
    files = defaultdict(dict)
    for ln in read_table(spark, tables, "settlement_lines").collect():
        files[ln.file_name][ln.line_number] = ln.line
    groups = defaultdict(list)
    for name, lines in files.items():
        groups[tuple(sorted(lines.items()))].append(name)
    want = set()
    for names in groups.values():
        first = min(names)
        for name in names:
            if name != first:
                want.add((name, first, len(files[name])))
    got = {(r.file_name, r.original_file, r.lines)
           for r in ld.duplicate_settlement_files_job(spark, tables).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_message_encode_round_trips_through_ingest(spark, request, folder):
    tables = request.getfixturevalue(folder)
    tx = read_table(spark, tables, "transactions_raw")
    encoded = ig.transaction_message_encode_job(spark, tables)
    for r in encoded.limit(200).collect():
        keys = list(json.loads(r.value, object_pairs_hook=lambda pairs: [k for k, _ in pairs]))
        order = [c for c in TRANSACTION_COLUMNS if c in keys]
        assert keys == order
    # Ingest of the encoded values gives back every row that has a timestamp, with the fraction
    # of a second dropped and a missing flag read as false.
    messages = encoded.select("transaction_id", encoded["value"].cast("binary").alias("data"))
    back = accepted_transactions(decode_messages(messages))
    want = Counter()
    for row in tx.collect():
        if row.timestamp is None:
            continue
        values = row.asDict()
        values["timestamp"] = values["timestamp"].replace(microsecond=0)
        values["is_flagged"] = bool(values["is_flagged"])
        want[norm(tuple(values[c] for c in TRANSACTION_COLUMNS))] += 1
    assert Counter(rows_of(back)) == want


def test_settlement_columns_are_the_csv_header():
    assert ld.CSV_HEADER.split(",") == list(SETTLEMENT_COLUMNS)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_settlement_file_summary_matches_brute_force(spark, request, folder):
    tables = request.getfixturevalue(folder)
    want = defaultdict(lambda: {"lines": 0, "accepted": 0, "header": 0, "short_row": 0,
                                "bad_date": 0, "net_settled": None})
    for ln in read_table(spark, tables, "settlement_lines").collect():
        reason, row = brute.parse_line(ln.line)
        f = want[ln.file_name]
        f["lines"] += 1
        if reason:
            f[reason] += 1
            continue
        f["accepted"] += 1
        if row[5] == "SETTLED" and row[4] is not None:
            f["net_settled"] = row[4] if f["net_settled"] is None else f["net_settled"] + row[4]
    got = {r.file_name: r.asDict() for r in ld.settlement_file_summary_job(spark, tables).collect()}
    assert set(got) == set(want)
    for name, f in want.items():
        g = got[name]
        assert g["lines"] == g["accepted"] + g["header"] + g["short_row"] + g["bad_date"]
        assert {k: norm(g[k]) for k in f} == {k: norm(v) for k, v in f.items()}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_transaction_totals_match_brute_force(spark, request, folder):
    tables = request.getfixturevalue(folder)
    rows = read_table(spark, tables, "transactions_raw").collect()
    amounts = [r.amount for r in rows if r.amount is not None]
    dead = sum(1 for m in read_table(spark, tables, "tx_messages").collect()
               if brute.decode(bytes(m.data))[0] is not None)
    want = norm((len(rows), sum(amounts) if amounts else None,
                 sum(1 for r in rows if r.is_flagged), dead,
                 len({r.merchant_name for r in rows if r.merchant_name is not None}),
                 len({r.card_type for r in rows if r.card_type is not None})))
    assert rows_of(ig.transaction_totals_job(spark, tables)) == [want]
