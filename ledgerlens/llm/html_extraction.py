"""The main text of web pages, chosen by a recurrent block labeller.

A page is read as a sequence of text blocks. A bidirectional LSTM sees, for each block, a vector of
the elements around it, a vector of its hashed words and its size, and labels the block as main text
or not with the whole page as context.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from functools import cache, lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.arrow_text import texts, with_columns
from ledgerlens.llm.html_blocks import Block, page_blocks
from ledgerlens.llm.page_layouts import made_up_page
from ledgerlens.sources.tables import read_table

PATH_SIZE, WORD_SIZE, SIZE_FEATURES = 96, 16, 3
INPUT = 2 * PATH_SIZE + WORD_SIZE + SIZE_FEATURES
HIDDEN = 24
TRAINING_PAGES = 1500
BATCH_BLOCKS = 20_000


@lru_cache(maxsize=100_000)
def _name_vector(name: str) -> np.ndarray:
    signs = np.random.default_rng(crc32(name.encode())).integers(0, 2, PATH_SIZE)
    return (2 * signs - 1) / np.sqrt(PATH_SIZE / 4)


@lru_cache(maxsize=100_000)
def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    """All elements around a block, and the innermost one again by itself."""
    names = {name for element in path for name in element.split()}
    whole = sum((_name_vector(name) for name in sorted(names)), np.zeros(PATH_SIZE))
    return np.concatenate([whole, _name_vector(path[-1].split()[0] if path else "")])


def block_features(blocks: list[Block]) -> np.ndarray:
    rows = np.zeros((len(blocks), INPUT), np.float32)
    for row, block in zip(rows, blocks):
        words = block.text.split()
        row[:2 * PATH_SIZE] = _path_vector(block.path)
        row[2 * PATH_SIZE:-SIZE_FEATURES] = np.bincount(
            [crc32(word.encode("utf-8", "replace")) % WORD_SIZE for word in words],
            minlength=WORD_SIZE) / len(words)
        row[-SIZE_FEATURES:] = (np.log1p(len(words)) / 4, min(1.0, block.linked / len(block.text)),
                                block.text[-1] in ".!?")
    return rows


class BlockLabeller:
    """A bidirectional LSTM with one output per block, trained by backpropagation through time."""

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.weights = {}
        for side in "fb":  # forward and backward
            self.weights[f"{side}x"] = rng.standard_normal((INPUT, 4 * HIDDEN)) / np.sqrt(INPUT / 2)
            self.weights[f"{side}h"] = rng.standard_normal((HIDDEN, 4 * HIDDEN)) / np.sqrt(HIDDEN)
            self.weights[f"{side}c"] = np.repeat([0.0, 1.0, 0.0, 0.0], HIDDEN)
        self.weights["o"] = rng.standard_normal(2 * HIDDEN) / np.sqrt(HIDDEN)
        self.weights["oc"] = np.zeros(1)

    def _run(self, side: str, x: np.ndarray, mask: np.ndarray, training: bool = False
             ) -> tuple[np.ndarray, list]:
        """Hidden states over time-major input; a state is 0 where the page has no block.

        The steps between them are kept for ``training`` only.
        """
        inputs = x @ self.weights[f"{side}x"] + self.weights[f"{side}c"]
        hidden = cell = np.zeros((x.shape[1], HIDDEN))
        states, steps = np.zeros((*x.shape[:2], HIDDEN)), []
        order = range(len(x)) if side == "f" else reversed(range(len(x)))
        for t in order:
            gates = inputs[t] + hidden @ self.weights[f"{side}h"]
            gates[:, :3 * HIDDEN] = 1 / (1 + np.exp(-np.clip(gates[:, :3 * HIDDEN], -40, 40)))
            gates[:, 3 * HIDDEN:] = np.tanh(gates[:, 3 * HIDDEN:])
            enter, keep, show, new = np.split(gates, 4, axis=1)
            before = hidden, cell
            cell = (keep * cell + enter * new) * mask[t][:, None]
            hidden = show * np.tanh(cell)
            states[t] = hidden
            if training:
                steps.append((t, gates, before, cell))
        return states, steps

    def scores(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        both = np.concatenate([self._run(side, x, mask)[0] for side in "fb"], axis=2)
        return both @ self.weights["o"] + self.weights["oc"]

    def slopes(self, x: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean logistic loss over the blocks of a batch."""
        runs = {side: self._run(side, x, mask, training=True) for side in "fb"}
        both = np.concatenate([runs["f"][0], runs["b"][0]], axis=2)
        score = both @ self.weights["o"] + self.weights["oc"]
        error = (1 / (1 + np.exp(-score)) - labels) * mask / mask.sum()
        out = {"o": np.einsum("tb,tbh->h", error, both), "oc": error.sum(keepdims=True).ravel()}
        for n, side in enumerate("fb"):
            over = error[..., None] * self.weights["o"][n * HIDDEN:(n + 1) * HIDDEN]
            recurrent = self.weights[f"{side}h"]
            into = np.zeros((*x.shape[:2], 4 * HIDDEN))
            out[f"{side}h"] = np.zeros_like(recurrent)
            d_hidden = d_cell = np.zeros((x.shape[1], HIDDEN))
            for t, gates, (hidden, cell), after in reversed(runs[side][1]):
                enter, keep, show, new = np.split(gates, 4, axis=1)
                bent = np.tanh(after)
                d_hidden = d_hidden + over[t]
                d_cell = (d_cell + d_hidden * show * (1 - bent**2)) * mask[t][:, None]
                into[t] = np.concatenate([
                    d_cell * new * enter * (1 - enter), d_cell * cell * keep * (1 - keep),
                    d_hidden * bent * show * (1 - show), d_cell * enter * (1 - new**2)], axis=1)
                out[f"{side}h"] += hidden.T @ into[t]
                d_hidden, d_cell = into[t] @ recurrent.T, d_cell * keep
            flat = into.reshape(-1, 4 * HIDDEN)
            out[f"{side}x"] = x.reshape(-1, INPUT).T @ flat
            out[f"{side}c"] = flat.sum(axis=0)
        return out

    def label(self, pages: list[list[Block]]) -> list[np.ndarray]:
        """For each page, which of its blocks are main text; pages of like length run together."""
        labels = [np.zeros(0, bool)] * len(pages)
        order = sorted((i for i, page in enumerate(pages) if page), key=lambda i: len(pages[i]))
        while order:
            longest = len(pages[order[-1]])
            batch = order[-max(1, BATCH_BLOCKS // longest):]
            del order[-len(batch):]
            x, mask = _padded([block_features(pages[i]) for i in batch])
            found = self.scores(x, mask) > 0
            for column, i in enumerate(batch):
                labels[i] = found[:len(pages[i]), column]
        return labels


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages side by side in time-major order, and a mask of the blocks they have."""
    x = np.zeros((max(map(len, pages)), len(pages), INPUT), np.float32)
    mask = np.zeros(x.shape[:2])
    for column, page in enumerate(pages):
        x[:len(page), column], mask[:len(page), column] = page, 1
    return x, mask


@cache
def train_labeller(pages: int = TRAINING_PAGES, epochs: int = 8, batch: int = 32, rate: float = 0.01,
                   seed: int = 3) -> BlockLabeller:
    """A labeller trained on ``pages`` made-up pages; the same arguments give the same one.

    It is kept for later calls of this process.
    """
    rng, samples = random.Random(seed), []
    for _ in range(pages):
        html, main = made_up_page(rng)
        blocks = page_blocks(html)
        samples.append((block_features(blocks), np.array([b.text in main for b in blocks], float)))
    samples.sort(key=lambda sample: len(sample[0]))
    batches = []
    for start in range(0, len(samples), batch):
        x, mask = _padded([features for features, _ in samples[start:start + batch]])
        labels = np.zeros_like(mask)
        for column, (_, own) in enumerate(samples[start:start + batch]):
            labels[:len(own), column] = own
        batches.append((x, mask, labels))
    model = BlockLabeller(seed)
    mean = {name: np.zeros_like(w) for name, w in model.weights.items()}
    square = {name: np.zeros_like(w) for name, w in model.weights.items()}
    step = 0
    for epoch in range(epochs):
        rng.shuffle(batches)
        for x, mask, labels in batches:
            step += 1
            pace = rate * (1 - (step - 1) / (epochs * len(batches)))
            for name, slope in model.slopes(x, mask, labels).items():  # Adam
                mean[name] = 0.9 * mean[name] + 0.1 * slope
                square[name] = 0.99 * square[name] + 0.01 * slope**2
                model.weights[name] -= pace * (mean[name] / (1 - 0.9**step)) / (
                    np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)
    return model


def extract_text(pages: DataFrame, model: BlockLabeller) -> DataFrame:
    """``page_id, url, text, n_chars``: the main text of every row of ``pages``.

    Blocks are joined by newlines in page order; within a block, white space is one space and
    character references are decoded. Pages without html or main text have the empty text. Further
    columns are ignored, repeated rows each get a row, and an empty table gives no rows.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                found = [page_blocks(html) for html in texts(part, "html")]
                chosen = ["\n".join(block.text for block, main in zip(blocks, labels) if main)
                          for blocks, labels in zip(found, model.label(found))]
                yield with_columns(part, ["page_id", "url"], text=pa.array(chosen, pa.string()))

    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInArrow(
        extract, "page_id long, url string, text string").withColumn(
            "n_chars", F.length("text").cast("long"))


def html_extraction_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract_text(read_table(spark, tables_dir, "pages"), train_labeller())
