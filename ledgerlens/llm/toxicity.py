"""Toxicity categories of documents, predicted by a chain of linear models.

The categories are predicted one after another. The model of each category reads which telling words
and word beginnings a document contains, and the probabilities of the categories before it. While
training, those probabilities come from models that have not seen the document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.arrow_text import texts
from ledgerlens.sources.tables import read_table

LETTERS = regex.compile(r"\p{L}+")
PREFIXES = (4, 5, 6, 7)
MOST_TRAINING_DOCS = 6_000
THRESHOLD = 0.5


def word_marks(word: str) -> set[str]:
    """The letter runs of a word, and how each begins, marked by a hyphen."""
    runs = LETTERS.findall(word.lower())
    return {*runs, *(f"{run[:n]}-" for run in runs for n in PREFIXES if len(run) > n)}


def _thinned(samples: list[str]) -> np.ndarray:
    """Rows to learn from: one of each group of near copies, told by two least shingle hashes.

    Copies share even their rarest words, which would pass for signs of their category.
    """
    seen: set[tuple[int, int]] = set()
    kept = []
    for row, text in enumerate(samples):
        words = text.lower().split()
        hashes = [zlib.crc32(" ".join(words[i:i + 3]).encode("utf-8", "replace"))
                  for i in range(max(1, len(words) - 2))]
        least = {(0, min(hashes)), (1, min(h * 0x9E3779B1 % 2**32 for h in hashes))}
        if not least & seen:
            kept.append(row)
        seen |= least
    return np.array(kept, np.int64)


@dataclass
class Marks:
    """Which marks each document has, as parallel arrays of document and mark numbers."""

    rows: np.ndarray
    marks: np.ndarray
    names: list[str]

    @classmethod
    def of(cls, samples: list[str]) -> Marks:
        number: dict[str, int] = {}
        memory: dict[str, np.ndarray] = {}  # for the words that recur
        once: set[int] = set()
        rows, marks = [], []
        for row, text in enumerate(samples):
            own = [np.zeros(0, np.int32)]
            for word in set(text.split()):
                found = memory.get(word)
                if found is None:
                    found = np.array([number.setdefault(m, len(number)) for m in word_marks(word)],
                                     np.int32)
                    if hash(word) in once:
                        memory[word] = found
                    once.add(hash(word))
                own.append(found)
            marks.append(np.unique(np.concatenate(own)))
            rows.append(np.full(len(marks[-1]), row, np.int32))
        return cls(np.concatenate([np.zeros(0, np.int32), *rows]),
                   np.concatenate([np.zeros(0, np.int32), *marks]), list(number))


@dataclass
class LinearModel:
    """Logistic regression on telling marks and on the probabilities of earlier categories."""

    weights: dict[str, float] = field(default_factory=dict)
    earlier: list[float] = field(default_factory=list)
    bias: float = -6.0

    @classmethod
    def fit(cls, found: Marks, labels: np.ndarray, earlier: np.ndarray, rows: np.ndarray,
            steps: int = 400, rate: float = 0.1, decay: float = 1e-5) -> LinearModel:
        used = np.zeros(len(labels), bool)
        used[rows] = True
        positives = int(labels[used].sum())
        if not positives or positives == used.sum():
            return cls(earlier=[0.0] * earlier.shape[1], bias=6.0 if positives else -6.0)
        mine = used[found.rows]
        telling = _telling(found.marks[mine], labels[found.rows[mine]], len(found.names),
                           positives, int(used.sum()))
        column = np.full(len(found.names), -1)
        column[telling] = np.arange(len(telling))
        chosen = mine & (column[found.marks] >= 0)
        at, place = column[found.marks[chosen]], np.cumsum(used)[found.rows[chosen]] - 1
        target, probabilities = labels[used].astype(float), earlier[used]

        # Adam on all rows at once; the last entries are the earlier categories and the bias.
        w = np.zeros(len(telling) + earlier.shape[1] + 1)
        w[-1] = np.log(positives / (used.sum() - positives))
        mean, square = np.zeros_like(w), np.zeros_like(w)
        for step in range(1, steps + 1):
            score = np.bincount(place, w[at], len(target)) + probabilities @ w[len(telling):-1] + w[-1]
            error = (1 / (1 + np.exp(-score)) - target) / len(target)
            slope = np.concatenate([np.bincount(at, error[place], len(telling)),
                                    error @ probabilities, [error.sum()]])
            slope[:-1] += decay * w[:-1]
            mean = 0.9 * mean + 0.1 * slope
            square = 0.99 * square + 0.01 * slope**2
            w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
        return cls({found.names[mark]: float(w[i]) for i, mark in enumerate(telling)},
                   w[len(telling):-1].tolist(), float(w[-1]))

    def scores(self, found: Marks, earlier: np.ndarray) -> np.ndarray:
        weight = np.array([self.weights.get(name, 0.0) for name in found.names])
        score = np.bincount(found.rows, weight[found.marks], len(earlier)) if len(weight) else 0.0
        return 1 / (1 + np.exp(-(score + earlier @ np.array(self.earlier) + self.bias)))


def _telling(marks: np.ndarray, labels: np.ndarray, names: int, positives: int,
             docs: int) -> np.ndarray:
    """Marks whose link with the category is too strong for chance among that many marks."""
    have = np.bincount(marks, minlength=names)
    hits = np.bincount(marks, labels, names)

    def part(n, share_of, expected):
        return n * np.log(np.maximum(n, 1e-9) / np.maximum(share_of * expected, 1e-9))

    share = positives / docs
    g = 2 * (part(hits, have, share) + part(have - hits, have, 1 - share)
             + part(positives - hits, docs - have, share)
             + part(docs - have - positives + hits, docs - have, 1 - share))
    return np.flatnonzero(g > 2 * np.log(max(2, np.count_nonzero(have))))


@dataclass
class ToxicityChain:
    """One model per category, in the order in which they are predicted."""

    categories: list[str]
    models: list[LinearModel]

    @classmethod
    def fit(cls, samples: list[str], labels: np.ndarray, categories: list[str],
            folds: int = 5) -> ToxicityChain:
        """``labels`` has a row per sample and a column per category, of zeros and ones."""
        kept = _thinned(samples)
        found, labels = Marks.of([samples[i] for i in kept]), labels[kept]
        fold = np.arange(len(kept)) % folds
        earlier, models = np.zeros((len(kept), 0)), []
        for k in range(len(categories)):
            models.append(LinearModel.fit(found, labels[:, k], earlier, np.arange(len(kept))))
            unseen = np.zeros(len(kept))
            for part in range(folds if k + 1 < len(categories) else 0):
                model = LinearModel.fit(found, labels[:, k], earlier, np.flatnonzero(fold != part))
                unseen[fold == part] = model.scores(found, earlier)[fold == part]
            earlier = np.column_stack([earlier, unseen])
        return cls(categories, models)

    def predictor(self):
        """A function from texts to an array with a row per text and a column per category."""
        known = {mark for model in self.models for mark in model.weights}
        telling: dict[str, set[str]] = {}  # words that have known marks
        seen: set[str] = set()

        def predict(batch: Iterable[str]) -> np.ndarray:
            rows = []
            for text in batch:
                words = set(text.split())
                if len(seen) > 300_000:
                    seen.clear()
                for word in words - seen:
                    if found := word_marks(word) & known:
                        telling[word] = found
                seen.update(words)
                marks = set().union(*(telling[word] for word in words & telling.keys()))
                probabilities: list[float] = []
                for model in self.models:
                    score = model.bias + sum(model.weights.get(mark, 0.0) for mark in sorted(marks))
                    score += sum(map(float.__mul__, model.earlier, probabilities))
                    probabilities.append(float(1 / (1 + np.exp(-score))))
                rows.append(probabilities)
            return np.array(rows).reshape(-1, len(self.models))

        return predict


def train_toxicity(docs: DataFrame, labels: DataFrame, categories: dict[str, Column],
                   most_docs: int = MOST_TRAINING_DOCS) -> ToxicityChain:
    """Learns the categories from labelled documents.

    ``categories`` maps each category to a condition on the columns of ``labels``, in the order of
    the chain. Rows where a condition is null are left out. At most about ``most_docs`` labelled
    documents are used, chosen by a hash of their id; this bounds what reaches Spark's driver.
    """
    rows = labels.select("doc_id", *(condition.cast("int").alias(f"label_{i}")
                                     for i, condition in enumerate(categories.values()))).dropna()
    part = int(1e6 * min(1.0, most_docs / max(1, rows.count())))
    chosen = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < part).dropDuplicates(
        ["doc_id"])
    sample = (docs.select("doc_id", "text").dropna().join(chosen, "doc_id").toPandas()
              .sort_values(["doc_id", "text"], ignore_index=True))
    wanted = sample[[f"label_{i}" for i in range(len(categories))]].to_numpy()
    return ToxicityChain.fit(sample["text"].tolist(), wanted, list(categories))


def score_toxicity(docs: DataFrame, chain: ToxicityChain, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, a probability per category, and ``rejected``: whether any reaches the threshold.

    Whole texts are read. Null and empty texts have no marks and get the models' base rates.
    Repeated rows each get a row, columns besides ``doc_id`` and ``text`` are ignored, and an empty
    table gives no rows. Without usable labels every document counts as clean.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predict = chain.predictor()
        for batch in batches:
            found = predict(texts(batch, "text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(column) for column in found.T)],
                names=["doc_id", *chain.categories])

    columns = ", ".join(f"`{name}` double" for name in chain.categories)
    scored = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        score, f"doc_id long, {columns}")
    return scored.withColumn("rejected", F.greatest(F.lit(0.0), *chain.categories) >= threshold)


def abuse_categories() -> dict[str, Column]:
    """The categories that the ``labels`` table supports: abuse, and abuse within junk text."""
    return {"abusive": F.col("toxic") == 1,
            "abusive_junk": (F.col("toxic") == 1) & (F.col("quality") == 0)}


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that a chain learned from ``labels`` rejects."""
    scored = score_toxicity(docs, train_toxicity(docs, labels, abuse_categories()))
    rejected = scored.where("rejected").select(F.col("doc_id").alias("_id"))
    return docs.join(rejected, docs["doc_id"].eqNullSafe(F.col("_id")), "left_anti")


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels")
    return score_toxicity(docs, train_toxicity(docs, labels, abuse_categories()))
