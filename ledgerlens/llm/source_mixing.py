"""Mixing sources of documents to target weights.

The documents of a source are laid end to end in a seeded random order and cut into blocks of equal
numbers of words. Sainte-Lague apportionment deals blocks to the sources by highest quotients, which
gives every output shard a whole number of blocks per source. A source's blocks are then taken from a
seeded starting point on, round and round until its quota is met, so all documents are taken equally
often, give or take one, and at most two documents are cut.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.session import reliable_checkpoint
from ledgerlens.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
TOTAL_SHARE = 1.5
MOST_REPEATS = 2
BLOCK_WORDS = 16
SHARDS = 64
DOCS_PER_BUCKET = 50_000


def text_hash() -> Column:
    """Tells documents apart that share an id."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def word_count(text: str) -> Column:
    return F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(WORD)).cast("long")


def capped_targets(sizes: list[int], weights: list[float], total: float,
                   most_repeats: float = MOST_REPEATS) -> list[float]:
    """Shares of ``total`` by weight, none above ``most_repeats`` times its size.

    What a capped source can't use is shared out among the others by weight, until none is above.
    """
    targets = [0.0] * len(sizes)
    free, left = [i for i, size in enumerate(sizes) if size > 0], total
    while free:
        unit = left / sum(weights[i] for i in free)
        above = [i for i in free if unit * weights[i] > most_repeats * sizes[i]]
        if not above:
            for i in free:
                targets[i] = unit * weights[i]
            break
        for i in above:
            targets[i] = float(most_repeats * sizes[i])
            left -= targets[i]
        free = [i for i in free if i not in set(above)]
    return targets


def apportion(weights: list[float], seats: int) -> list[int]:
    """Sainte-Lague apportionment: each seat goes to the highest ``weight / (2 * seats held + 1)``.

    Starts from rounded shares, which are the method's own result for a nearby number of seats, and
    deals out or takes back the few seats that remain. Ties go to the earlier source.
    """
    whole = sum(weights)
    if not whole:
        return [0] * len(weights)
    held = [int(w * seats / whole + 0.5) for w in weights]
    while (spare := seats - sum(held)) > 0:
        best = max(range(len(held)), key=lambda i: (weights[i] / (2 * held[i] + 1), -i))
        held[best] += 1
    while spare < 0:
        worst = min((i for i in range(len(held)) if held[i]),
                    key=lambda i: (weights[i] / (2 * held[i] - 1), -i))
        held[worst] -= 1
        spare += 1
    return held


@dataclass(frozen=True)
class MixPlan:
    """What each source gives: one entry per source, in the order of the weights."""

    sources: list[str | None]
    docs: list[int]
    sizes: list[int]
    targets: list[float]
    taken: list[int]
    shard_ends: list[list[int]]


def plan_mix(totals: list[tuple[str | None, int, int]], weights: tuple[float, ...] = WEIGHTS,
             total_share: float = TOTAL_SHARE, block_words: int = BLOCK_WORDS,
             shards: int = SHARDS) -> MixPlan:
    """Targets and block quotas from ``(source, documents, words)`` of every source.

    Sources are ordered by code point with null last, and the weights repeat along that order.
    """
    totals = sorted(totals, key=lambda row: (row[0] is None, row[0] or ""))
    sizes = [words for _, _, words in totals]
    targets = capped_targets(sizes, [weights[i % len(weights)] for i in range(len(totals))],
                             total_share * sum(sizes))
    blocks = round(sum(targets) / block_words)
    quotas = [apportion(targets, blocks * (shard + 1) // shards) for shard in range(shards)]
    ends = [[min(quota[i] * block_words, MOST_REPEATS * sizes[i]) for quota in quotas]
            for i in range(len(totals))]
    return MixPlan([row[0] for row in totals], [row[1] for row in totals], sizes, targets,
                   [end[-1] for end in ends], ends)


def _start(source: str | None, size: int, seed: int, block_words: int) -> int:
    """The seeded block at which the taking of a source begins, as a word position."""
    draw = hashlib.sha256(f"{seed}:{source!r}".encode("utf-8", "surrogatepass")).digest()
    return int.from_bytes(draw[:8], "big") % max(1, size // block_words) * block_words


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                total_share: float = TOTAL_SHARE, block_words: int = BLOCK_WORDS,
                shards: int = SHARDS, seed: int = 7) -> DataFrame:
    """What the mix takes of every document of ``docs``.

    Adds to ``doc_id, source``: ``size`` (words), ``source_size``, ``target`` and ``taken`` (words,
    repeats counted), ``text_hash``, and ``pieces``: an array of ``shard, start, length`` in words, one
    for each run of words that the mix takes. No document is taken more than twice.

    A null text has no words and null is a source of its own. Repeated rows are separate documents.
    Columns besides ``doc_id``, ``source`` and ``text`` are ignored. An empty table gives no rows.
    Only one total per source reaches the driver. The same rows give the same mix.
    """
    spark = docs.sparkSession
    sized = reliable_checkpoint(docs.select(
        "doc_id", "source", text_hash().alias("text_hash"), word_count("text").alias("size")))
    totals = sized.groupBy("source").agg(F.count("*").alias("docs"), F.sum("size").alias("words"))
    plan = plan_mix([tuple(row) for row in totals.collect()], weights, total_share, block_words,
                    shards)
    sources = spark.createDataFrame(
        [(source, size, target, taken, _start(source, size, seed, block_words),
          1 + n // DOCS_PER_BUCKET, ends)
         for source, n, size, target, taken, ends in zip(
             plan.sources, plan.docs, plan.sizes, plan.targets, plan.taken, plan.shard_ends)],
        "_source string, source_size long, target double, source_taken long, first long, "
        "buckets int, shard_ends array<long>")

    # A document's place in its source: buckets of the seeded order add up to where each begins.
    draw = F.xxhash64("doc_id", F.lit(seed))
    placed = sized.join(sources, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    placed = placed.withColumn("draw", draw).withColumn(
        "bucket", F.pmod("draw", F.col("buckets")).cast("int"))
    begins = placed.groupBy("source", "bucket").agg(F.sum("size").alias("words")).select(
        F.col("source").alias("_source"), F.col("bucket").alias("_bucket"),
        (F.sum("words").over(Window.partitionBy("source").orderBy("bucket")) - F.col("words"))
        .alias("begin"))
    within = Window.partitionBy("source", "bucket").orderBy(
        "draw", "doc_id", "text_hash").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = placed.join(begins, F.col("source").eqNullSafe(F.col("_source"))
                         & (F.col("bucket") == F.col("_bucket")))
    placed = placed.withColumn(
        "at", F.col("begin") + F.sum("size").over(within) - F.col("size"))
    return (placed.withColumn("pieces", _pieces())
            .withColumn("taken", F.aggregate("pieces", F.lit(0).cast("long"),
                                             lambda total, piece: total + piece["length"]))
            .select("doc_id", "source", "size", "source_size", "target", "taken", "text_hash",
                    "pieces"))


def _pieces() -> Column:
    """The runs of a document's words that its source's taking passes over.

    The taking starts at word ``first`` of the source and runs for ``source_taken`` words round the
    source. Seen from that start, the document's words lie at ``at - first`` plus whole rounds.
    """
    size, whole = F.col("size"), F.col("source_size")
    rounds = F.sequence(F.lit(-1), F.lit(MOST_REPEATS))

    def run(lap: Column) -> Column:
        place = F.col("at") - F.col("first") + lap * whole
        start = F.greatest(-place, F.lit(0).cast("long"))
        end = F.least(size, F.col("source_taken") - place)
        shard = F.size(F.filter("shard_ends", lambda end_of: end_of <= place + start))
        return F.struct(shard.alias("shard"), start.alias("start"), (end - start).alias("length"))

    return F.filter(F.transform(rounds, run), lambda piece: piece["length"] > 0)


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: a row per piece, with the columns of ``docs`` and the piece's text.

    A document taken whole keeps its text; of a cut one, the words taken are joined by spaces. An
    ``n_chars`` column, if there is one, follows the text. Documents that share a ``doc_id`` are told
    apart by source and text. Of rows that agree in all three, one stands for all: it gives the
    pieces of each, so the words add up to what the mix takes.
    """
    key = F.struct("doc_id", "source", "text_hash")  # equal structs may hold nulls
    mixed = mix_sources(docs, **options).select(
        key.alias("_key"), F.col("size").alias("_size"), F.explode("pieces").alias("_piece"))
    texts = docs.withColumn("_key", F.struct("doc_id", "source", text_hash().alias("text_hash")))
    words = F.regexp_extract_all("text", F.lit(f"({WORD})"), F.lit(1))
    cut = F.array_join(F.slice(words, (F.col("_piece.start") + 1).cast("int"),
                               F.col("_piece.length").cast("int")), " ")
    text = F.when(F.col("_piece.length") == F.col("_size"), F.col("text")).otherwise(cut)
    taken = texts.dropDuplicates(["_key"]).join(mixed, "_key").withColumn("text", text)
    if "n_chars" in docs.columns:
        taken = taken.withColumn("n_chars", F.length("text").cast(
            dict(docs.dtypes)["n_chars"]))
    return taken.select(*docs.columns)


def source_mixing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mix_sources(read_table(spark, tables_dir, "documents")).drop("text_hash", "pieces")
