"""Exact duplicate documents, found batch by batch against immutable snapshots.

The digests of documents already taken in form a snapshot: immutable parts, one per batch, each with
static filters that are built once and kept beside it. A new batch is first reduced to one row per
digest, then screened by the filters: digests that are surely new skip the snapshot, the others are
looked up in it exactly. What changed becomes the next part; no earlier part is written again.
Documents that share a digest are then compared byte for byte. Only their texts move.
"""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.fuse_filter import FuseFilter
from ledgerlens.session import run_folder
from ledgerlens.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
KEYS_PER_FILTER = 1_000_000


def normalised(text: str) -> Column:
    """The text with A-Z lower-cased and every other character kept; null is empty."""
    return F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, LOWER)


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def stored(rows: DataFrame) -> DataFrame:
    """``rows`` written to the shared folder and read back, so that Spark knows their size."""
    path = run_folder(rows.sparkSession, "exact-dedup")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def digest_groups(digests: DataFrame) -> DataFrame:
    """One row per digest: the largest ``doc_id`` and the number of rows."""
    return digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"),
                                         F.count("*").alias("group_size"))


def short_keys(digests: DataFrame, digest: str) -> DataFrame:
    """Eight bytes for each digest, so that many more fit a join that leaves the texts in place.

    A few other digests share a key. Whoever uses the keys must look at the digests themselves after.
    """
    return stored(digests.select(F.xxhash64(digest).alias("_key")).distinct())


def current_groups(parts: DataFrame) -> DataFrame:
    """One row per digest of a snapshot's parts. Later rows hold larger totals, so the largest count."""
    return parts.groupBy("digest").agg(F.max("keep_id").alias("keep_id"),
                                       F.max("group_size").alias("group_size"))


def build_filters(part: DataFrame, buckets: int) -> DataFrame:
    """One static filter per bucket of a part's digests: ``bucket``, the filter and its shape."""
    def build(group: pd.DataFrame) -> pd.DataFrame:
        made = FuseFilter.build(group["key"].to_numpy())
        return pd.DataFrame({"bucket": group["bucket"].iloc[:1], "seed": made.seed,
                             "segment": made.segment, "segments": made.segments,
                             "prints": [made.prints.tobytes()]})

    keyed = part.select(_bucket(buckets), F.xxhash64("digest").alias("key"))
    return keyed.groupBy("bucket").applyInPandas(
        build, "bucket int, seed int, segment int, segments int, prints binary")


def screen(incoming: DataFrame, filters: DataFrame, buckets: int) -> DataFrame:
    """Adds ``maybe_known``: false where no digest behind the filters can match."""
    import numpy as np

    def test(rows: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        known = np.zeros(len(rows), bool)
        for f in found.itertuples():
            prints = np.frombuffer(f.prints, np.uint8)
            known |= FuseFilter(f.seed, f.segment, f.segments, prints).maybe(rows["key"].to_numpy())
        return rows[["digest", "keep_id", "group_size"]].assign(maybe_known=known)

    keyed = incoming.select("*", _bucket(buckets), F.xxhash64("digest").alias("key"))
    return keyed.groupBy("bucket").cogroup(filters.groupBy("bucket")).applyInPandas(
        test, "digest string, keep_id long, group_size long, maybe_known boolean")


def _bucket(buckets: int) -> Column:
    return F.pmod(F.hash("digest"), F.lit(buckets)).alias("bucket")


def next_part(parts: DataFrame, filters: DataFrame, incoming: DataFrame, buckets: int) -> DataFrame:
    """What a batch of digest groups adds to a snapshot: ``digest, keep_id, group_size, fresh``.

    Totals include the earlier parts. ``fresh`` marks digests that no earlier part holds. Only digests
    that pass the filters are looked up; the rest are new by proof.
    """
    screened = stored(screen(incoming, filters, buckets))
    maybe = screened.where("maybe_known")
    known = current_groups(parts.join(maybe.select("digest"), "digest", "left_semi")).select(
        "digest", F.col("keep_id").alias("old_id"), F.col("group_size").alias("old_size"))
    looked_up = maybe.join(known, "digest", "left").select(
        "digest", F.greatest("keep_id", "old_id").alias("keep_id"),
        (F.col("group_size") + F.coalesce("old_size", F.lit(0))).alias("group_size"),
        F.isnull("old_size").alias("fresh"))
    return looked_up.unionAll(screened.where("not maybe_known").select(
        "digest", "keep_id", "group_size", F.lit(True).alias("fresh")))


def exact_duplicates(docs: DataFrame, batches: int = 2, digest=sha256,
                     keys_per_filter: int = KEYS_PER_FILTER) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Texts are equal when identical
    after lower-casing A-Z; null equals the empty text. The row with the largest ``doc_id`` of equal
    texts is kept. Rows repeated whole count as copies and share their id's flag. Rows without an id
    are kept only if no equal text has one. An empty table gives an empty result.

    The rows arrive in ``batches``, dealt by a hash of the id; each adds one part to the snapshot of
    those before it.
    """
    text = normalised("text")
    digests = stored(docs.select(
        "doc_id", digest(text).alias("digest"),
        F.pmod(F.xxhash64("doc_id"), F.lit(batches)).cast("int").alias("batch")))
    buckets = 1 + digests.count() // keys_per_filter
    first = digest_groups(digests.where("batch = 0")).withColumn("fresh", F.lit(True))
    parts, filters = [stored(first)], []
    for batch in range(1, batches):
        filters.append(stored(build_filters(parts[-1].where("fresh"), buckets)))
        incoming = digest_groups(digests.where(F.col("batch") == batch))
        parts.append(stored(next_part(reduce(DataFrame.unionAll, parts),
                                      reduce(DataFrame.unionAll, filters), incoming, buckets)))

    shared = stored(current_groups(reduce(DataFrame.unionAll, parts).where("group_size > 1")))
    keys = short_keys(shared, "digest")
    members = docs.select("doc_id", digest(text).alias("digest"), text.alias("text")).join(
        keys, F.xxhash64("digest") == F.col("_key"), "left_semi")
    texts = stored(  # equal bytes meet here; copies within a task are one row
        members.groupBy("digest", "text").agg(F.lit(1))
        .groupBy("digest").agg(F.count("*").alias("texts")).where("texts > 1"))
    alone = F.isnull("group_size")
    found = digests.join(shared, "digest", "left").select(
        "digest", "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"))
    if not texts.isEmpty():  # different texts under one digest: group these by the text itself
        clash = members.join(texts.select("digest"), "digest", "left_semi")
        by_text = clash.groupBy("digest", "text").agg(F.max("doc_id").alias("keep_id"),
                                                      F.count("*").alias("group_size"))
        again = clash.join(by_text, ["digest", "text"]).select(
            "digest", "doc_id", "keep_id", "group_size")
        found = found.join(texts, "digest", "left_anti").unionByName(again)
    return found.select("doc_id", "keep_id", "group_size",
                        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                        F.col("digest").alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns kept.

    Rows whose text occurs once pass straight through; only those with copies are compared again.
    """
    found = exact_duplicates(docs)
    keys = short_keys(found.where("group_size > 1"), "text_sha256")
    kept = found.where("kept").select(
        F.col("doc_id").alias("_kept_id"), F.col("text_sha256").alias("_kept_digest")).join(
        keys, F.xxhash64("_kept_digest") == F.col("_key"), "left_semi")
    marked = docs.withColumn("_digest", sha256(normalised("text")))
    key = F.xxhash64("_digest") == F.col("_key")
    alone = marked.join(keys, key, "left_anti")
    left = marked.join(keys, key, "left_semi").join(
        kept, (F.col("_digest") == F.col("_kept_digest"))
        & F.col("doc_id").eqNullSafe(F.col("_kept_id")), "left_semi")
    one_each = left.withColumn("_text", normalised("text")).dropDuplicates(["doc_id", "_text"])
    return alone.drop("_digest").unionByName(one_each.drop("_digest", "_text"))


def exact_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exact_duplicates(read_table(spark, tables_dir, "documents"))
