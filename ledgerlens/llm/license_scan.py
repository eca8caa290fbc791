"""Finding licence notices in texts, word by word, also where words were changed or left out.

The notices' words form one suffix automaton. A text is streamed through it, which gives the stretches
that a notice holds as they stand. Long stretches that follow each other in the text and in the same
notice are chained into one span, and a span that covers most of its notice states that licence.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.license_notices import NOTICES, PHRASES
from ledgerlens.llm.suffix_automaton import SuffixAutomaton
from ledgerlens.sources.tables import read_table

LEAST_WORDS = 4
WIDEST_GAP = 12
LEAST_SHARE = 0.8
#: Letters and digits, with A-Z in lower case, and all bytes of other characters; the rest is a space.
WORD_BYTES = bytes(byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)).lower()
FOUND = pa.schema([
    ("doc_id", pa.int64()), ("n_words", pa.int64()),
    ("phrases", pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))),
    ("spans", pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()),
                                  ("end_word", pa.int64()), ("share", pa.float64())]))),
    ("closest", pa.float64())])
FOUND_COLUMNS = ("doc_id long, n_words long, phrases array<struct<label string, word long>>, "
                 "spans array<struct<label string, first_word long, end_word long, share double>>, "
                 "closest double")


def words_of(text: str | None) -> list[bytes]:
    """The runs of letters, digits and characters beyond ASCII, with only A-Z put in lower case."""
    return (text or "").encode().translate(WORD_BYTES).split()


class LicenseScanner:
    """Finds ``phrases`` (words to label) and spans of ``notices`` (pairs of label and text)."""

    def __init__(self, notices: list[tuple[str, str]], phrases: dict[str, str]):
        texts = [(label, words_of(text)) for label, text in [*notices, *((b, a) for a, b in phrases.items())]]
        self.labels = [label for label, _ in texts]
        self.texts = [words for _, words in texts]
        self.phrases = [(words_of(phrase), label) for phrase, label in phrases.items()]
        self.shortest = min((len(words) for words, _ in self.phrases), default=LEAST_WORDS)
        self.automaton = SuffixAutomaton(self.texts, self.shortest)
        self.named: dict[tuple[int, int], list[tuple[int, str]]] = {}

    def _named(self, state: int, length: int) -> list[tuple[int, str]]:
        """Phrases inside a stretch: words from the phrase's start to the stretch's end, and label."""
        if (state, length) not in self.named:
            number, end = self.automaton.ends[state][0]
            stretch = self.texts[number][end - length:end]
            self.named[state, length] = [
                (length - at, label) for words, label in self.phrases
                for at in range(length) if stretch[at:at + len(words)] == words]
        return self.named[state, length]

    def scan(self, words: list[bytes]) -> tuple[list[tuple], list[tuple], float]:
        """Sorted places of phrases, sorted spans of notices, and the largest share of a notice."""
        places: set[tuple[int, str]] = set()
        open_chains: dict[int, list[tuple[int, int, int, int]]] = {}
        spans: dict[tuple[int, int], tuple[int, int]] = {}
        closest = 0.0
        for state, length, end in self.automaton.read(words, self.shortest):
            places.update((end - back, label) for back, label in self._named(state, length))
            if length < LEAST_WORDS:
                continue
            for number, upto in self.automaton.ends[state]:
                near = [chain for chain in open_chains.get(number, ())
                        if end - length - chain[1] <= WIDEST_GAP]
                # The stretch alone, or added to the chain that then covers most of the notice.
                first, covered = end - length, length
                for start, last, place, before in near:
                    more = before + min(length, end - last, upto - place)
                    if end > last and upto > place and more > covered:
                        first, covered = start, more
                open_chains[number] = [*near, (first, end, upto, covered)]
                if covered > spans.get((number, first), (0, 0))[1]:
                    spans[number, first] = end, covered
                closest = max(closest, covered / len(self.texts[number]))
        stated = sorted((first, -end, self.labels[number], covered / len(self.texts[number]))
                        for (number, first), (end, covered) in spans.items()
                        if covered >= LEAST_SHARE * len(self.texts[number]))
        kept, reached = [], {}
        for first, end, label, share in stated:
            if -end > reached.get(label, 0):  # else it lies within a longer span of the same licence
                reached[label] = -end
                kept.append((label, first, -end, share))
        return sorted(places), kept, 1.0 if places else closest


@cache
def _scanner(notices: tuple[tuple[str, str], ...], phrases: tuple[tuple[str, str], ...]) -> LicenseScanner:
    return LicenseScanner(list(notices), dict(phrases))


def scan_licenses(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES,
                  phrases: dict[str, str] = PHRASES) -> DataFrame:
    """One row per row of ``docs`` (``doc_id, text``) with the licences that its whole text states.

    ``phrases`` lists every place where a phrase stands, with its first word counted from 0, and
    ``spans`` the stretches that cover at least 80% of a notice's words; where notices share words,
    a stretch goes to those that hold the longest part of it. ``closest`` is the largest share of a
    notice that the text covers, a phrase counting as a whole one.

    Null and empty texts have no words. Repeated rows are scanned again, further columns are ignored,
    and an empty table gives no rows. Rows are scanned where they are read; nothing is shuffled.
    """
    key = tuple(notices), tuple(phrases.items())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _scanner(*key)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                words = words_of(text.as_py())
                places, spans, closest = scanner.scan(words)
                rows.append({
                    "doc_id": doc_id, "n_words": len(words), "closest": closest,
                    "phrases": [{"label": label, "word": word} for word, label in places],
                    "spans": [dict(zip(("label", "first_word", "end_word", "share"), span))
                              for span in spans]})
            yield pa.RecordBatch.from_pylist(rows, schema=FOUND)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        scan, FOUND_COLUMNS)


def license_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence labels of every document, by phrases alone and with the notices that it states."""
    named, stated = F.col("phrases.label"), F.col("spans.label")
    return scan_licenses(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"), F.array_max("phrases.word").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(named)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(named, stated)), ",").alias("labels"),
        F.col("closest").alias("score"), "spans")
