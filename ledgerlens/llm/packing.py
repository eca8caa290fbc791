"""Packing documents into token sequences of several context lengths.

A document's full windows become sequences of their own. What remains is routed to the shortest
context length that holds it. Each length is then packed from the longest down: a window opens with
its own tier's documents, its gap is filled with whole documents of shorter tiers, and what no whole
document fits is closed with a cut one. Windows therefore come out full. Sequences of one length are
grouped into training steps of equal numbers of tokens.
"""

from __future__ import annotations

import os
from bisect import bisect_right, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.arrow_text import texts
from ledgerlens.llm.word_ids import word_ids
from ledgerlens.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
END_ID = 2
TIERS = (512, 1024, 2048, 4096)
STEP_TOKENS = 65_536
POOL_TOKENS = 2_000_000
MOST_WORDS = 600_000
PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
          "sequence_tokens long, step_id long, ids binary")


class TierPacker:
    """Packs the documents of one task; ``rows`` collects the finished pieces."""

    def __init__(self, task: int, tiers: tuple[int, ...] = TIERS, step_tokens: int = STEP_TOKENS):
        self.tiers, self.step_tokens, self.base = sorted(tiers), step_tokens, task << 33
        self.rest: list[tuple[int, int, int]] = []  # (tokens left, document, first token left)
        self.docs: dict[int, tuple[int, bytes]] = {}
        self.number = self.sequences = 0
        self.in_tier = dict.fromkeys(self.tiers, 0)
        self.rows: list[tuple] = []
        self.waiting = 0

    def add(self, doc_id: int, ids: bytes) -> None:
        tokens, longest, start = len(ids) // 4, self.tiers[-1], 0
        self.docs[self.number] = doc_id, ids
        while tokens - start >= longest:
            self._write([(self.number, start, longest)])
            start += longest
        if start < tokens:
            insort(self.rest, (tokens - start, self.number, start))
            self.waiting += tokens - start
        else:
            del self.docs[self.number]
        self.number += 1

    def pack(self, last: bool = False) -> None:
        """Packs what waits, each tier from the longest down.

        A window opens only if what waits can fill it. The remainder is smaller than a window of
        its documents' tier; it waits for more documents, or, if it is the ``last``, goes into
        ever shorter windows whose lengths are powers of two, so that nothing is padded.
        """
        while self.rest:
            window = next(tier for tier in self.tiers if tier >= self.rest[-1][0])
            if self.waiting < window:
                if not last:
                    return
                window = 1 << self.waiting.bit_length() - 1
            gap, pieces = window, []
            while gap:
                fits = bisect_right(self.rest, (gap, float("inf"), 0))
                tokens, number, start = self.rest.pop(fits - 1 if fits else 0)
                used = min(tokens, gap)
                pieces.append((number, start, used))
                if used < tokens:
                    insort(self.rest, (tokens - used, number, start + used))
                gap -= used
            self.waiting -= window
            self._write(pieces)
            open_docs = {number for _, number, _ in self.rest}
            for number, _, _ in pieces:
                if number not in open_docs:
                    self.docs.pop(number, None)

    def _write(self, pieces: list[tuple[int, int, int]]) -> None:
        total, offset = sum(length for _, _, length in pieces), 0
        step = self.in_tier.get(total, 0) // max(1, self.step_tokens // total)
        self.in_tier[total] = self.in_tier.get(total, 0) + 1
        for number, start, length in pieces:
            doc_id, ids = self.docs[number]
            self.rows.append((doc_id, start, length, len(ids) // 4, self.base + self.sequences,
                              offset, total, self.base + (total << 18) + step,
                              ids[4 * start:4 * (start + length)]))
            offset += length
        self.sequences += 1

    def take(self) -> pa.RecordBatch:
        rows, self.rows = self.rows, []
        names = [field.split()[0] for field in PIECES.split(", ")]
        columns = list(zip(*rows)) or [[]] * len(names)
        return pa.RecordBatch.from_arrays(
            [pa.array(column, pa.binary() if name == "ids" else pa.int64())
             for name, column in zip(names, columns)], names=names)


def pack_documents(docs: DataFrame, vocabulary: str | None = None, end_id: int = END_ID,
                   tiers: tuple[int, ...] = TIERS, step_tokens: int = STEP_TOKENS,
                   most_words: int = MOST_WORDS) -> DataFrame:
    """The pieces of token sequences that hold every document of ``docs``.

    Columns: ``doc_id``; ``start``, the document's tokens before the piece; ``length``;
    ``doc_tokens``; ``sequence_id``; ``offset`` in the sequence; ``sequence_tokens``, the
    sequence's length, always a power of two if the tiers are; ``step_id``, the group of equally
    long sequences it trains with; and ``ids``, little-endian unsigned 32-bit token ids.

    ``vocabulary`` is a tokenizer file that drops white space between words; the default is the
    49k-word vocabulary in ``$TOKENIZER_DIR``. Every document ends with ``end_id``, so a null or
    empty text is that id alone. Columns besides ``doc_id`` and ``text`` are ignored, and repeated
    rows are packed again. An empty table gives no rows.

    A worker remembers the ids of ``most_words`` words from task to task, in about 300 bytes each.

    Each task packs its own rows from a pool of bounded size, so nothing is shuffled and a lost task
    gives the same sequences when it runs again.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    end = end_id.to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(path, most_words)
        packer = TierPacker(TaskContext.get().partitionId(), tiers, step_tokens)
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts(batch, "text")):
                packer.add(doc_id, words.of(text) + end)
                if packer.waiting >= POOL_TOKENS:
                    packer.pack()
                if len(packer.rows) >= 5000:
                    yield packer.take()
        packer.pack(last=True)
        yield packer.take()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(pack, PIECES)


def packing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed pieces of all documents, with a checksum in place of the token ids."""
    return pack_documents(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset", "sequence_tokens", "step_id")
