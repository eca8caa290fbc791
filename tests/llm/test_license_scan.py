"""Licence scanning against plain searches, on small made-up texts."""

import random
import re

import pytest

from ledgerlens.llm.license_notices import NOTICES, PHRASES
from ledgerlens.llm.license_scan import LicenseScanner, license_scan_job, scan_licenses, words_of
from ledgerlens.llm.suffix_automaton import SuffixAutomaton
from ledgerlens.sources.tables import read_table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = {code: code + 32 for code in range(65, 91)}


def plain_words(text):
    return WORD.findall((text or "").translate(UPPER))


def plain_places(text):
    words = plain_words(text)
    return sorted((at, label) for phrase, label in PHRASES.items() for at in range(len(words))
                  if words[at:at + len(phrase.split())] == phrase.split())


def inside(part, text):
    return any(text[at:at + len(part)] == part for at in range(len(text) - len(part) + 1))


@pytest.mark.parametrize("letters", ["ab", "abc", "abcdefgh"])
def test_stretches_equal_a_plain_search(letters):
    draw = random.Random(len(letters))
    for _ in range(40):
        texts = ["".join(draw.choices(letters, k=draw.randrange(12))) for _ in range(4)]
        read = "".join(draw.choices(letters + "z", k=30))
        automaton = SuffixAutomaton(texts)
        found = list(automaton.read(read))
        for state, length, end in found:
            stretch = read[end - length:end]
            assert sorted(automaton.ends[state]) == [
                (n, at) for n, text in enumerate(texts) for at in range(1, len(text) + 1)
                if text[:at].endswith(stretch) and at >= length]
        longest = {}  # by end, for the ends where the longest stretch can't go on
        for end in range(1, len(read) + 1):
            length = next((k for k in range(end, 0, -1)
                           if any(inside(read[end - k:end], text) for text in texts)), 0)
            if length and not any(inside(read[end - length:end + 1], text) for text in texts
                                  if end < len(read)):
                longest[end] = length
        assert longest == {end: max(n for _, n, at in found if at == end) for _, _, end in found}


def test_words_and_places(spark, odd):
    texts = ["MIT License", "mit\x7flicense cc-by CC BY-NC", "the Apache\n\n LICENSE, apache license", "émit license",
             None, "", "  ", "gnu general gnu general public license", "İ Ünder CC BY cc b\x00y",
             "cc by cc by " * 2000]
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)],
                                 "doc_id long, text string, n_words string")
    found = {row.doc_id: row for row in scan_licenses(docs).collect()}
    assert len(found) == len(texts)
    for number, text in enumerate(texts):
        row = found[number]
        assert row.n_words == len(plain_words(text))
        assert [(place.word, place.label) for place in row.phrases] == plain_places(text)
    assert scan_licenses(docs.where("false")).count() == 0
    table = read_table(spark, odd, "documents")
    texts = {row.doc_id: row.text for row in table.select("doc_id", "text").collect()}
    rows = license_scan_job(spark, odd).collect()
    assert len(rows) == table.count()
    for row in rows:
        places = plain_places(texts[row.doc_id])
        words = [word for word, _ in places]
        labels = {label for _, label in places}
        assert (row.n_words, row.n_base) == (len(plain_words(texts[row.doc_id])), len(places))
        assert (row.first_word, row.last_word) == (
            min(words, default=None), max(words, default=None))
        assert row.base_labels == ",".join(sorted(labels))
        assert labels <= set(row.labels.split(",")) and 0 <= row.score <= 1


def test_every_notice_is_found_within_other_words():
    scanner = LicenseScanner(NOTICES, PHRASES)
    for label, notice in NOTICES:
        words = words_of(f"zebra {notice} zebra")
        _, spans, _ = scanner.scan(words)
        assert (label, 1, len(words) - 1, 1.0) in spans


def test_changed_notices_are_chained():
    scanner = LicenseScanner(NOTICES, PHRASES)
    label, notice = next(pair for pair in NOTICES if pair[1].startswith("Permission is hereby"))
    words = words_of(notice)
    changed = words[:20] + [b"zebra", b"zebra"] + words[21:50] + words[52:]
    places, spans, closest = scanner.scan(changed)
    assert not places and closest == pytest.approx((len(words) - 3) / len(words))
    assert [span[:3] for span in spans] == [(label, 0, len(changed))]
    assert scanner.scan(words[:30])[1] == []
    far = words[:30] + [b"zebra"] * 50 + words[30:]
    assert scanner.scan(far)[1] == [] and scanner.scan(far)[2] < 0.8


def test_words_in_common_use_state_no_licence():
    text = "This is the version of the work that you can use, and the list of conditions in the file."
    places, spans, closest = LicenseScanner(NOTICES, PHRASES).scan(words_of(text))
    assert (places, spans) == ([], []) and closest < 0.5
