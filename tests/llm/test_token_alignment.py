"""Token alignment against plain loops over every pair of tokens, on small made-up texts."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerlens.llm import token_alignment
from ledgerlens.llm.token_alignment import align, align_documents, gallop
from ledgerlens.llm.token_units import TokenUnits

TEXTS = [
    "The quick brown fox, jumping over 1234567 lazy dogs.", "unbelievable antidisestablishmentarianism",
    "", None, " ", "  two  spaces   here ", "tail \n", "a\n b\n\n  c\td \r\n};\r\n x", "é" * 30, "naïve café 東京タワー",
    "word<|endoftext|>word </s> <s> <0x41>", "made ▁ up", "\x00 \x1f\x85\xa0 x", "🙂🙂   　ok",
    "ab" * 3000, "the the the the", "the the the the"]


@pytest.fixture(scope="module")
def units():
    folder = os.environ["TOKENIZER_DIR"]
    return TokenUnits(f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model", 50)


def whole(units, text):
    """Ids of the whole text, by one call of each tokenizer, with the bytes of every token."""
    a = units.a.encode(" " + text, add_special_tokens=False).ids
    b = units.b.encode(text)
    a_bytes, b_bytes = [units.a_tokens[i] for i in a], [units.b_tokens[i] for i in b]
    same = b"".join(a_bytes) == (" " + text).encode() == b"".join(b_bytes)
    return (a, b, a_bytes, b_bytes) if text and same else ([], [], [], [])


def spans(tokens):
    ends = np.cumsum([len(token) for token in tokens]).tolist()
    return list(zip([0, *ends], ends))


def brute(units, texts):
    links, rows = [], []
    for text in texts:
        a, b, a_bytes, b_bytes = whole(units, text or "")
        a_spans, b_spans = spans(a_bytes), spans(b_bytes)
        links.append([(a[i], b[j]) for i, (low, high) in enumerate(a_spans)
                      for j, (start, end) in enumerate(b_spans) if low < end and start < high])
        cuts = sorted({end for _, end in a_spans} & {end for _, end in b_spans})
        groups = [(",".join(str(i) for i, (_, end) in zip(a, a_spans) if low < end <= high) + "|"
                   + ",".join(str(i) for i, (_, end) in zip(b, b_spans) if low < end <= high))
                  for low, high in zip([0, *cuts], cuts)]
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        rows.append([len(a), len(b), len(groups), len(links[-1]), digest])
    counts = Counter(pair for held in links for pair in set(held))
    most = defaultdict(int)
    for (a, _), count in counts.items():
        most[a] = max(most[a], count)
    return [(*row[:4], sum(counts[pair] == most[pair[0]] for pair in held),
             sum(counts[pair] for pair in held), row[4]) for row, held in zip(rows, links)]


def test_ids_equal_those_of_whole_texts(units):
    characters = [chr(c) for c in range(0x3000) if not 0xD800 <= c < 0xE000]
    texts = [*filter(None, TEXTS), *(f"x{c}y {c} z{c} 1{c}{c}" for c in characters)]
    for text in texts:
        found, expected = units.of(text), whole(units, text)
        assert [ids.tolist() for ids in found] == [*expected[:2]], repr(text)


def test_stretches_found_together_have_the_ids_they_have_alone(units):
    parts = ["", " tail \n", "   spaces", " ▁", " x\n", "  ", " don't", "", " 東京", " ▁ up"]
    alone = [units._encode([part])[0] for part in parts]
    assert units.of_stretches(parts) == alone
    assert [ids is None for ids in alone] == ["▁" in part for part in parts]
    assert units.of_stretches([]) == []


def test_galloping_ranks_equal_a_plain_search():
    rng = np.random.default_rng(5)
    for short, long in ((1, 1), (1, 5000), (127, 130), (128, 128), (1000, 90_000), (4000, 4001)):
        both = [np.sort(rng.choice(200_000, size, replace=False)) for size in (short, long)]
        ends = [np.append(ends, 200_000) for ends in both]
        assert gallop(*ends).tolist() == np.searchsorted(ends[1], ends[0]).tolist()


def test_align_is_symmetric():
    a, b = np.array([2, 3, 7, 9]), np.array([1, 3, 4, 5, 9])
    assert [part.tolist() for part in align(a, b)] == [
        [0, 0, 1, 2, 2, 2, 3], [0, 1, 1, 2, 3, 4, 4], [2, 4], [2, 5]]
    links = [set(zip(*(part.tolist() for part in found)))
             for found in (align(a, b)[:2], align(b, a)[1::-1])]
    assert links[0] == links[1]
    assert all(len(part) == 0 for part in align(a[:0], b[:0]))


@pytest.mark.parametrize("block_tokens", [1, 300, 1_000_000])
def test_documents_match_every_pair_of_tokens(spark, units, tmp_path, block_tokens):
    rows = [(i, text, "x") for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame([*rows, (None, "no id", "x")],
                                 "doc_id long, text string, n_links string").repartition(3)
    found = align_documents(docs, f"{tmp_path}/blocks", block_tokens=block_tokens).collect()
    expected = brute(units, [*TEXTS, "no id"])
    by_id = {row.doc_id: tuple(row)[1:] for row in found}
    assert len(found) == len(by_id) == len(expected)
    assert [by_id[i] for i in [*range(len(TEXTS)), None]] == expected


def test_repeated_stretches_are_aligned_once_in_a_block(units, monkeypatch):
    aligned = []
    monkeypatch.setattr(token_alignment, "align", lambda a, b: aligned.append(len(a)) or align(a, b))
    found = units.of_stretches([" unbelievable", " foxes"])
    held = [np.array([0, 1] * 50), np.array([1])]
    block = token_alignment._block(0, [7, 8], held, found, units.a_lengths, units.b_lengths)
    text = "unbelievable foxes"
    assert aligned == [len(whole(units, text)[0])]
    assert [row["n_links"] for row in block["documents"][0].as_py()] == [
        row[3] for row in brute(units, [" ".join([text] * 50), "foxes"])]


def test_no_rows(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert align_documents(docs, f"{tmp_path}/blocks").count() == 0
