"""Counting and listing events that fall in closed time ranges, without a nested-loop join.

A literal ``ts BETWEEN start AND end`` join plans as a broadcast nested loop over every
transaction. Instead the count in ``[start, end]`` is ``le(end) - lt(start)``, where ``le(x)`` and
``lt(x)`` count the events at or before, and strictly before, the point ``x``:

* the events are aggregated once, map-side, into two rows per time bucket, one for the events
  exactly on its start and one for those after it, so the shuffle carries two rows per bucket per
  task, not one per event;
* the events before a point come from a running sum over the buckets and the points together,
  taken within each UTC day; only one total per day goes through a sum over all days;
* a point on a bucket boundary (every aligned window bound is one) needs nothing else; only a point
  inside a bucket joins back to that bucket's events.

To list the events themselves, ranges and events meet in time buckets, and the exact bounds are
checked there. Each range uses buckets about as wide as itself, so it touches few of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 300
DAY_MICROS = 86_400_000_000
#: Each width of buckets is this many times the one before; a range touches one more at most.
WIDENING = 8


def closed_range_counts(ranges: DataFrame, events: DataFrame, start: str = "window_start",
                        end: str = "window_end", ts: str = "timestamp",
                        bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                        count_name: str = "transactions") -> DataFrame:
    """One row per distinct ``(start, end)`` of ``ranges`` with the number of ``events`` whose
    ``ts`` lies in the closed range; copies count, null timestamps never; 0 when none."""
    width = F.lit(bucket_seconds * 1_000_000)
    ev = (events.where(F.col(ts).isNotNull())
                .select(F.unix_micros(F.col(ts)).alias("us"))
                .withColumn("b", F.col("us") - F.pmod(F.col("us"), width)))
    per_bucket = (ev.groupBy("b", (F.col("us") > F.col("b")).alias("after_start"))
                    .agg(F.count(F.lit(1)).cast("long").alias("tot")))

    spans = ranges.select(F.col(start).alias("s"), F.col(end).alias("e")).distinct()
    points = (spans.where(F.col("s") <= F.col("e"))
                   .select("s", "e", F.inline(F.array(
                       F.struct(F.lit(1).alias("sign"), F.unix_micros("e").alias("x"),
                                F.lit(True).alias("inclusive")),
                       F.struct(F.lit(-1).alias("sign"), F.unix_micros("s").alias("x"),
                                F.lit(False).alias("inclusive")))))
                   .withColumn("b", F.col("x") - F.pmod(F.col("x"), width)))

    # Within a bucket, in this order: points that count none of its events here, the events on its
    # start, the points that include those, and the events after its start.
    day = (F.col("b") - F.pmod(F.col("b"), F.lit(DAY_MICROS))).alias("day")
    includes_start = (F.col("x") == F.col("b")) & F.col("inclusive")
    marks = points.select(day, "b", F.when(includes_start, 2).otherwise(0).alias("o"),
                          F.lit(0).cast("long").alias("tot"), "s", "e", "sign", "x", "inclusive")
    buckets = per_bucket.select(day, "b", F.when(F.col("after_start"), 3).otherwise(1).alias("o"),
                                "tot")
    rows = marks.unionByName(buckets, allowMissingColumns=True)
    in_day = (Window.partitionBy("day").orderBy("b", "o")
                    .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    earlier_days = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (rows.groupBy("day").agg(F.sum("tot").alias("tot"))
                .select("day", F.coalesce(F.sum("tot").over(earlier_days), F.lit(0)).alias("earlier")))
    # A left join: an inner one would add a filter to one use of the buckets, and scan events again.
    prefixed = (rows.withColumn("through", F.sum("tot").over(in_day))
                    .where(F.col("sign").isNotNull())
                    .join(days, "day", "left")
                    .select("s", "e", "sign", "x", "inclusive", "b",
                            (F.col("earlier") + F.col("through")).alias("before")))

    # Events in the point's own bucket up to the point, for points inside a bucket only.
    off = points.where(F.col("x") != F.col("b")).select("b", "x", "inclusive").distinct()
    up_to = (F.when(F.col("inclusive"), F.col("us") <= F.col("x"))
               .otherwise(F.col("us") < F.col("x")))
    partial = (off.join(ev, "b").where(up_to)
                  .groupBy("b", "x", "inclusive").agg(F.count(F.lit(1)).cast("long").alias("part")))

    totals = (prefixed.join(partial, ["b", "x", "inclusive"], "left")
                      .groupBy("s", "e")
                      .agg(F.sum(F.col("sign") * (F.col("before")
                                                  + F.coalesce("part", F.lit(0)))).alias("n")))
    return (spans.join(totals, ["s", "e"], "left")
                 .select(F.col("s").alias(start), F.col("e").alias(end),
                         F.coalesce(F.col("n"), F.lit(0)).cast("long").alias(count_name)))


def events_in_ranges(ranges: DataFrame, events: DataFrame, start: str = "window_start",
                     end: str = "window_end", ts: str = "timestamp",
                     bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Each distinct ``(start, end)`` of ``ranges`` with every row of ``events`` whose ``ts`` lies in
    the closed range: both bounds, then the columns of ``events``.

    Ranges may overlap and have any length; copies of an event each give a row. Null bounds or times,
    and ranges that end before they start, match nothing. An event is sent once for each width of
    buckets in use, which is once if all ranges are about equally long.
    """
    narrowest = bucket_seconds * 1_000_000
    # Of the widths narrowest * WIDENING ** n, the least that isn't below the range's own length.
    steps = F.ceil(F.log(float(WIDENING), (F.col("_e") - F.col("_s")) / F.lit(narrowest)))
    spans = (ranges.select(F.unix_micros(start).alias("_s"), F.unix_micros(end).alias("_e"))
             .where("_s <= _e").distinct()
             .withColumn("_step", F.greatest(F.lit(0), F.coalesce(steps, F.lit(0))).cast("int")))
    used = sorted(row[0] for row in spans.select("_step").distinct().collect())  # at most 20 or so

    def bucket(time: str, step: Column) -> Column:
        width = F.lit(narrowest) * F.pow(F.lit(WIDENING), step).cast("long")
        return F.floor((F.col(time) - F.pmod(F.col(time), width)) / width).cast("long")

    touched = spans.withColumn("_bucket", F.explode(F.sequence(
        bucket("_s", F.col("_step")), bucket("_e", F.col("_step")))))
    timed = (events.where(F.col(ts).isNotNull())
             .select(F.struct(*events.columns).alias("_event"), F.unix_micros(ts).alias("_us"),
                     F.explode(F.array(*[F.lit(step) for step in used]).cast("array<int>")).alias("_step"))
             .withColumn("_bucket", bucket("_us", F.col("_step"))))
    met = timed.join(touched, ["_step", "_bucket"]).where("_us between _s and _e")
    return met.select(F.timestamp_micros("_s").alias(start), F.timestamp_micros("_e").alias(end),
                      "_event.*")
