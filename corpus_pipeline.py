"""The corpus pipeline: from raw documents to packed token sequences.

Toxic documents, exact copies and near copies go, the sources are mixed to their target weights, and
the mix is packed. Each stage takes ``(spark, docs, tables_dir)`` and returns the next one's
documents; the last returns the pieces of the packed sequences.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm.exact_dedup import drop_exact_duplicates
from ledgerlens.llm.packing import pack_documents
from ledgerlens.llm.simhash_dedup import drop_near_duplicates
from ledgerlens.llm.source_mixing import mixed_documents
from ledgerlens.llm.toxicity import drop_toxic
from ledgerlens.session import shared_root
from ledgerlens.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return drop_toxic(docs, read_table(spark, tables_dir, "labels"))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    # Workers keep this memory while later runs need theirs for other stages, so it is held small.
    return pack_documents(docs, most_words=150_000)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact dedup", remove_exact_copies),
    ("near dedup", remove_near_copies),
    ("mix sources", mix),
    ("pack", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each written to the shared folder and read again."""
    folder = f"{shared_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
