"""Event times and late messages checked against plain-Python statements of their rules."""

import datetime as dt
from collections import Counter

import pytest

from ledgerlens.plans import ingest as ig
from ledgerlens.sources.tables import read_table
from tests import brute
from tests.compare import norm

DELAY = dt.timedelta(minutes=1)
WINDOW = dt.timedelta(minutes=5)
EPOCH = dt.datetime(1970, 1, 1)


def _accepted(spark, tables):
    out = []
    for m in read_table(spark, tables, "tx_messages").collect():
        reason, row = brute.decode(bytes(m.data))
        if reason is None:
            out.append((m.message_id, m.publish_time, row["timestamp"]))
    return out


def _window_start(t):
    return t - (t - EPOCH) % WINDOW


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_late_messages_match_brute_force(spark, request, folder):
    tables = request.getfixturevalue(folder)
    rows = _accepted(spark, tables)
    by_publish = sorted(rows, key=lambda r: r[1])
    want, best, i = Counter(), None, 0
    while i < len(by_publish):
        j = i
        while j < len(by_publish) and by_publish[j][1] == by_publish[i][1]:
            j += 1
        mark = None if best is None else best - DELAY
        for message_id, published, event in by_publish[i:j]:
            start = _window_start(event)
            if mark is not None and start + WINDOW <= mark:
                want[norm((message_id, published, event, start, mark))] += 1
        for _, _, event in by_publish[i:j]:
            best = event if best is None else max(best, event)
        i = j
    got = Counter(norm(tuple(r)) for r in ig.late_messages_job(spark, tables).collect())
    assert got == want


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_message_event_times_match_brute_force(spark, request, folder):
    tables = request.getfixturevalue(folder)
    want = Counter(norm((mid, pub, ev, _window_start(ev), (pub - ev).total_seconds()))
                   for mid, pub, ev in _accepted(spark, tables))
    got = Counter(norm(tuple(r)) for r in ig.message_event_times_job(spark, tables).collect())
    assert got == want


def test_earlier_maxima_cross_second_and_hour_boundaries(spark):
    import random

    rng = random.Random(3)
    hour, second = 3_600_000_000, 1_000_000
    base = 1_772_323_200_000_000  # 2026-03-01 00:00:00 UTC, in microseconds
    keys = sorted({base + rng.choice([0, hour - 1, hour, 2 * hour + 5, 3 * hour]) +
                   rng.randrange(0, 3 * second) for _ in range(300)} | {base - 7, base + hour})
    rows = [(k, rng.randrange(-10**9, 10**9)) for k in keys]
    got = {r.pub_us: r.before for r in ig._earlier_maxima(
        spark.createDataFrame(rows, "pub_us long, m long")).collect()}
    best, want = None, {}
    for k, m in rows:
        want[k] = best
        best = m if best is None else max(best, m)
    assert got == want
