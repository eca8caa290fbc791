"""Closed-range counting checked against a brute-force count on small hand-made rows."""

import datetime as dt
import random
import re
from collections import Counter

from pyspark.sql import types as T

from ledgerlens.operators.ranges import closed_range_counts, events_in_ranges

BASE = dt.datetime(2026, 3, 1, 0, 0, 0)


def _brute(ranges, events):
    out = {}
    for s, e in set(ranges):
        out[(s, e)] = sum(1 for t in events if t is not None and s <= t <= e)
    return out


def test_closed_range_counts_matches_brute_force(spark):
    rng = random.Random(7)
    events = [BASE + dt.timedelta(seconds=rng.randrange(0, 3600), microseconds=rng.choice([0, 0, 5]))
              for _ in range(400)]
    # Events exactly on bucket boundaries and on range bounds, copies and nulls.
    events += [BASE + dt.timedelta(minutes=5 * k) for k in range(0, 12)] * 2
    events += [BASE + dt.timedelta(minutes=7, seconds=30)] * 3 + [None, None]
    ranges = [(BASE + dt.timedelta(minutes=5 * k), BASE + dt.timedelta(minutes=5 * k + 5))
              for k in range(12)]
    ranges += [
        (BASE + dt.timedelta(minutes=7, seconds=30), BASE + dt.timedelta(minutes=8)),
        (BASE + dt.timedelta(minutes=2, seconds=1), BASE + dt.timedelta(minutes=13, seconds=59)),
        (BASE + dt.timedelta(minutes=9), BASE + dt.timedelta(minutes=9)),
        (BASE + dt.timedelta(minutes=20), BASE + dt.timedelta(minutes=10)),
        (BASE - dt.timedelta(hours=2), BASE - dt.timedelta(hours=1)),
        (BASE + dt.timedelta(hours=2), BASE + dt.timedelta(hours=3)),
        (BASE - dt.timedelta(hours=1), BASE + dt.timedelta(hours=3)),
    ]
    ranges += ranges[:3]
    range_schema = T.StructType([T.StructField("window_start", T.TimestampType()),
                                 T.StructField("window_end", T.TimestampType())])
    event_schema = T.StructType([T.StructField("timestamp", T.TimestampType())])
    got = closed_range_counts(spark.createDataFrame(ranges, range_schema),
                              spark.createDataFrame([(t,) for t in events], event_schema))
    got = {(r.window_start, r.window_end): r.transactions for r in got.collect()}
    assert got == _brute(ranges, events)


def test_only_day_totals_pass_through_one_task(spark):
    """Ranges within, across and beyond days, some of them before 1970 or without events."""
    rng = random.Random(8)
    bases = [BASE, dt.datetime(1969, 12, 30)]
    events = [base + dt.timedelta(minutes=rng.choice([0, 1, 2, 4]) * 1440 + rng.randrange(1440),
                                  seconds=rng.choice([0, 0, 7])) for base in bases for _ in range(300)]
    events += [base + dt.timedelta(days=d) for base in bases for d in range(4)]
    bounds = [base + dt.timedelta(minutes=m) for base in bases
              for m in (-2000, 0, 5, 1435, 1440, 1441, 2880, 4325, 5760, 9000)]
    ranges = [(s, e) for s in bounds for e in bounds]
    counts = closed_range_counts(
        spark.createDataFrame(ranges, "window_start timestamp, window_end timestamp"),
        spark.createDataFrame([(t,) for t in events], "timestamp timestamp"))
    assert {(r.window_start, r.window_end): r.transactions for r in counts.collect()} == _brute(
        ranges, events)
    plan = counts._jdf.queryExecution().executedPlan().toString()
    gathered = re.findall(r"Exchange SinglePartition.*\n(.*)", plan)
    assert gathered and all("HashAggregate(keys=[day#" in line for line in gathered), gathered


def test_events_in_ranges_match_every_pair(spark):
    """Ranges from a point to ten years, overlapping, repeated, reversed and null."""
    rng = random.Random(9)
    events = [(n, BASE + dt.timedelta(seconds=rng.choice([0, 300, 301, 86400]) * rng.randrange(40),
                                      microseconds=rng.choice([0, 1]))) for n in range(200)]
    events += [events[0], (None, BASE), (7, None)]
    bounds = [BASE + dt.timedelta(seconds=s) for s in (-10 ** 8, 0, 300, 600, 601, 90_000, 3 * 10 ** 8)]
    ranges = [(s, e) for s in bounds for e in bounds] + [(BASE, BASE), (None, BASE), (BASE, None)]
    found = events_in_ranges(
        spark.createDataFrame(ranges, "window_start timestamp, window_end timestamp"),
        spark.createDataFrame(events, "_bucket long, timestamp timestamp"))
    assert Counter(map(tuple, found.collect())) == Counter(
        (s, e, n, t) for s, e in set(ranges) if s and e for n, t in events if t and s <= t <= e)
    assert "NestedLoop" not in found._jdf.queryExecution().executedPlan().toString()
