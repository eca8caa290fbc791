"""The corpus pipeline over small made-up documents, with copies, a toxic text and odd rows."""

import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline

DOCS = "doc_id long, source string, text string, n_chars long, digest string"


def made_up_tables(spark, folder):
    """Clean texts of random words; those that begin with "grumb" stand for insults."""
    rng = random.Random(12)

    def words(n):
        return ["".join(rng.choices("abcdefgh", k=5)) for _ in range(n)]

    clean = [" ".join(words(60)) for _ in range(120)]
    toxic = [" ".join(words(30) + [f"grumb{rng.choice('aeiou')}{rng.choice('lmnr')}"] * 6)
             for _ in range(60)]
    long = words(3000)
    near = [" ".join(long), " ".join([*long[:1500], "changed", *long[1501:]])]
    texts = clean + toxic + [clean[0].upper(), clean[0]] + near + [None, "", "long " * 20_000]
    rows = [(i, f"s{i % 3}" if i % 4 else None, text, len(text or ""), "x")
            for i, text in enumerate(texts)]
    rows += [(5, "s1", "another text under a known id " * 9, 270, "x"), rows[7], rows[7]]
    labels = [(i, int(120 <= i < 180), int(i % 3 > 0)) for i in range(180)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int, quality int").write.parquet(
        f"{folder}/labels.parquet")
    return texts


def test_each_stage_takes_effect(spark, tmp_path):
    folder = f"file://{tmp_path}"
    texts = made_up_tables(spark, folder)
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name.replace(' ', '-')}")
        docs = spark.read.parquet(f"{folder}/{name.replace(' ', '-')}")
        kept[name] = docs
        assert name == "pack" or docs.columns == columns

    def ids(name):
        return sorted(row.doc_id for row in kept[name].select("doc_id").collect())

    clean = set(range(len(texts))) - set(range(120, 180))
    assert set(ids("toxicity")) == clean and len(ids("toxicity")) == len(clean) + 3
    copies = {0, 180, 184}  # of equal texts the one with the largest id stays
    assert ids("exact dedup") == sorted([*(clean - copies), 5])
    near = set(ids("near dedup"))
    assert len(near & {182, 183}) == 1 and near | {182, 183} == clean - copies
    size = F.sum(F.size(F.split(F.trim("text"), " +"))).alias("words")
    before, after = (kept[name].where("text != ''").agg(size).first().words
                     for name in ("near dedup", "mix sources"))
    assert abs(after - 1.5 * before) < 0.02 * before
    sequences = defaultdict(list)
    for row in kept["pack"].collect():
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        ends = np.cumsum([length for _, length in sorted(pieces)])
        assert [at for at, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 4096


def test_an_empty_table_gives_no_sequences(spark, tmp_path):
    folder = f"file://{tmp_path}"
    made_up_tables(spark, f"{folder}/all")
    spark.read.parquet(f"{folder}/all/documents.parquet").where("false").write.parquet(
        f"{folder}/documents.parquet")
    spark.read.parquet(f"{folder}/all/labels.parquet").write.parquet(f"{folder}/labels.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
