"""Extraction, scoring, toxicity, mixing, packing, chats and archives on small made-up rows."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerlens.llm.chat_format import conversation_digests, format_conversations, read_turns
from ledgerlens.llm.context_tree import score_documents
from ledgerlens.llm.html_blocks import page_blocks
from ledgerlens.llm.html_extraction import extract_text, train_labeller
from ledgerlens.llm.packing import VOCABULARY, pack_documents
from ledgerlens.llm.source_mixing import apportion, capped_targets, mix_sources, mixed_documents
from ledgerlens.llm.toxicity import ToxicityChain, score_toxicity
from ledgerlens.llm.warc_archive import read_archive, write_archive
from ledgerlens.llm.word_ids import word_ids


def test_main_text_of_pages(spark):
    page = ("<body><nav><ul><li><a href=/>Home</a></ul></nav><script>var t='</p>'</script>"
            "<article><h1>Tea &amp; milk</h1><p>One\n two.<p>Three<br>four.</article>"
            "<section id=comments><p>Nice post.</p></section><footer>Contact us</footer>")
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<nav>Home</nav><!-- open")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    model = train_labeller()
    found = {row.page_id: row for row in extract_text(table, model).collect()}
    assert found[1].text == "Tea & milk\nOne two.\nThree four."
    assert found[1].n_chars == len(found[1].text)
    assert [found[i].text for i in (2, 3, 4)] == ["", "", ""]
    article = ("<h1>Title here</h1><p>A first paragraph with several words that tell a story.</p>"
               "<p>Then another one follows, which goes on for some time.</p>")
    layouts = ["<body>{}</body>", "<body><div id=root>{}</div></body>", "{}",
               "<body><nav><a href=/>Home</a></nav>{}<footer>Contact us</footer></body>",
               "<body><header>Acme News</header><article>{}</article></body>"]
    rows = [(i, "u", layout.format(article), "x") for i, layout in enumerate(layouts)]
    rows += [(9, "u", article + "<a " * 300_000, "x"), rows[0]]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    pages = extract_text(table, model).collect()
    main = "\n".join(block.text for block in page_blocks(article))
    assert len(pages) == len(rows) and all(row.text.startswith(main) for row in pages)
    assert all(row.text == main for row in pages if row.page_id != 9)
    assert extract_text(table.where("false"), model).count() == 0


def test_scores_beat_word_frequencies_and_sum_to_one(spark, tmp_path):
    rng = random.Random(1)
    parts = ["an", "ber", "ti", "so", "re", "mo"]
    texts = [" ".join("".join(rng.choices(parts, k=3)) for _ in range(60)) for _ in range(60)]
    one_letter = [chr(c) for c in range(33, 127) if not 65 <= c <= 90]
    rows = ([(i, text, i % 5 == 0, "x") for i, text in enumerate(texts + [None, "", "a b" * 40_000])]
            + [(1000 + i, letter, True, "x") for i, letter in enumerate(one_letter)])
    table = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean, score string")
    found = {row.doc_id: row for row in score_documents(table, f"file://{tmp_path}/lm").collect()}
    joined = score_documents(table, f"file://{tmp_path}/none", most_held=100, group_bytes=5000)
    assert joined.count() == len(rows)
    for row in joined.collect():
        assert tuple(row) == pytest.approx(tuple(found[row.doc_id]), rel=1e-9)
    held = [found[i] for i in range(0, 60, 5)]
    assert sum(row.score for row in held) > sum(row.base_score for row in held)
    assert 0 < sum(10 ** found[1000 + i].score for i in range(len(one_letter))) <= 1
    counts = Counter(w for i, t, held_out, _ in rows if not held_out for w in [*(t or "").split(), 0])
    total, smooth = sum(counts.values()), 0.1 * (len(counts) + 1)
    for i in (0, 1, 60):
        words = [*(rows[i][1] or "").split(), 0]
        base = sum(np.log10((counts[w] + 0.1) / (total + smooth)) for w in words)
        assert found[i].base_score == pytest.approx(base, rel=1e-5)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (
            len(words), sum(counts[w] > 0 for w in words), total)
    assert score_documents(table.where("false"), f"file://{tmp_path}/empty").count() == 0


def test_toxicity_chain_on_held_out_texts(spark):
    rng = random.Random(5)

    def text(insult):  # made-up words; those that begin with "grumb" stand for insults
        words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(40)]
        return " ".join(words + insult * [f"grumb{rng.choice('aeiou')}{rng.choice('lmnr')}"])

    labels = np.array([(i % 4 == 0, i % 8 == 0) for i in range(600)], int)
    texts = [text(toxic) + " spam" * junk for toxic, junk in labels]
    chain = ToxicityChain.fit(texts[:400], labels[:400], ["toxic", "junk"])
    found = chain.predictor()(texts[400:]) >= 0.5
    assert (found == labels[400:]).mean() > 0.97
    rows = spark.createDataFrame([(1, None, 0), (2, "", 0), (3, "grumbal " * 50_000, 0)],
                                 "doc_id long, text string, toxic int")
    assert [row.rejected for row in score_toxicity(rows, chain).orderBy("doc_id").collect()] == [
        False, False, True]


def test_apportionment_gives_seats_to_the_highest_quotients():
    weights, held = [53.0, 24.0, 24.0, 0.5], [0, 0, 0, 0]
    for seats in range(1, 60):
        best = max(range(4), key=lambda i: (weights[i] / (2 * held[i] + 1), -i))
        held[best] += 1
        assert apportion(weights, seats) == held
    assert capped_targets([10, 100, 100], [5, 2, 1], 150) == pytest.approx([20, 260 / 3, 130 / 3])


def test_mix_meets_its_targets(spark):
    rng = random.Random(8)
    rows = [(i, None if i % 5 == 4 else f"s{min(i % 9, 3)}", "w " * rng.randint(0, 90), -1)
            for i in range(700)] + [(700, "s0", None, -1), (701, "s1", "w " * 9000, -1)]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string, n_chars long")
    found = mix_sources(table).collect()
    assert len(found) == len(rows) and all(row.taken <= 2 * row.size for row in found)
    taken = defaultdict(int)
    for row in found:
        taken[row.source, row.target] += row.taken
    assert all(abs(words - target) <= 32 for (_, target), words in taken.items())
    assert sorted(map(str, found)) == sorted(map(str, mix_sources(table.repartition(5)).collect()))
    mixed = mixed_documents(table)
    assert mixed.columns == table.columns
    assert sum(len(row.text.split()) for row in mixed.collect()) == sum(taken.values())
    assert mix_sources(table.where("false")).count() == 0


def test_mixing_tells_documents_of_one_id_apart(spark):
    rows = [(i % 7 or None, "ab"[i % 2] if i % 5 else None, f"w{i % 30} " * (20 + i % 30), "x")
            for i in range(90)] + [(3, "a", "same words " * 40, "x")] * 4
    table = spark.createDataFrame(rows, "doc_id long, source string, text string, size string")
    taken = defaultdict(int)
    for row in mix_sources(table).collect():
        taken[row.source] += row.taken
    given = defaultdict(int)
    for row in mixed_documents(table).collect():
        given[row.source] += len(row.text.split())
    assert given == taken and set(taken) == {"a", "b", None}


def test_packed_sequences_hold_every_token_once(spark):
    rng = random.Random(6)
    texts = [None, "", "É ς ΑΣ 12 it's", "<|endoftext|> x", "long " * 9000] + [
        "".join(rng.choices("abc é'st1,. ", k=rng.randint(1, 4000))) for _ in range(80)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = pack_documents(table.repartition(3)).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    docs, sequences = defaultdict(list), defaultdict(list)
    for row in found:
        docs[row.doc_id].append((row.start, np.frombuffer(row.ids, "<u4").tolist()))
        sequences[row.sequence_id].append((row.offset, row.length, row.sequence_tokens))
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert [token for _, piece in sorted(docs[i]) for token in piece] == ids
    for pieces in sequences.values():
        ends = np.cumsum([length for _, length, _ in sorted(pieces)])
        assert [offset for offset, _, _ in sorted(pieces)] == [0, *ends[:-1]]
        assert ends[-1] == pieces[0][2] <= 4096 and int(ends[-1]).bit_count() == 1


def test_words_of_every_character_have_the_tokenizers_ids():
    words = word_ids(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), 2_000_000)
    texts = [f"th{c}th 1{c}1 .{c}. {c}{c}" for c in map(chr, [*range(0x3000), *range(0x3000, 0x110000, 97)])
             if not "\ud800" <= c <= "\udfff"]
    for start in range(0, len(texts), 20_000):
        part = texts[start:start + 20_000]
        for text, found in zip(part, words.tokenizer.encode_batch(part, add_special_tokens=False)):
            assert np.frombuffer(words.of(text), "<u4").tolist() == found.ids, repr(text)


def test_widely_spaced_pages_give_few_files(spark, tmp_path):
    table = spark.range(300).selectExpr(
        "id * 1000003 as page_id", "'u' as url", "repeat(string(id), 30) as html", "1 as shard")
    manifest = write_archive(table, f"file://{tmp_path}/warc", shard_bytes=6000).collect()
    records = [row.records for row in sorted(manifest)]
    assert sum(records) == 300 and records == [75] * 4
    none = write_archive(table.where("false"), f"file://{tmp_path}/none")
    assert none.count() == 0 == read_archive(spark, f"file://{tmp_path}/none").count()


def test_chats_are_read_back_exactly(spark):
    # Made-up turns whose texts and roles look like the template's own strings.
    turns = [("a|b\\p", "<|\\p<\\p|<<|end|>\\"), ("assistant", "\\"), ("assistant", ""),
             ("assistant", "<|next|>|<"), (None, None), ("x<|text|>", "\n<|start|>")]
    rows = [(1, i, role, text, "x") for i, (role, text) in enumerate(turns)] + [
        (2, None, "user", "hi" * 50_000, "x"), (None, 0, "user", "no id", "x")]
    table = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string, formatted string")
    made = format_conversations(table)
    found = made.where("conv_id = 1").select(read_turns("formatted").alias("turns")).first()
    assert [tuple(turn) for turn in found.turns] == [(r or "", t or "") for r, t in turns]
    digests = {row.conv_id: row for row in conversation_digests(made).collect()}
    assert digests[1].loss_chars == len("\\" + "<|next|>|<") and digests[2].loss_chars == 0
    assert len(digests) == 3


def test_archive_round_trip(spark, tmp_path):
    long = "<p>é</p>" * 200
    rows = [(1, "http://a/ b\r\nX: y", long), (5000, None, long), (9, "u", long + "!"), (3, "u", None),
            (4, "u", ""), (7, "u", "\r\n\r\nWARC/1.1\r\n"), (None, "u", long)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = f"file://{tmp_path}/warc"
    manifest = write_archive(table, folder, roll_bytes=300).collect()
    assert sum(row.records for row in manifest) == len(rows) and len(manifest) > 3
    cut = write_archive(table, f"{folder}-cut", shard_bytes=1000).collect()
    assert len({row.file[:12] for row in cut}) > 3
    again = {row.page_id: row for row in read_archive(spark, f"{folder}-cut").collect()}
    found = {row.page_id: row for row in read_archive(spark, folder).collect()}
    assert {i: (r.record_type, r.refers_to, r.payload_bytes) for i, r in found.items()} == {
        i: ("revisit", 5000, 1800) if html == long and i != 5000 else
        ("response", None, len((html or "").encode())) for i, _, html in rows}
    assert found == again
    write_archive(table, f"{folder}-again", roll_bytes=300)
    for row in manifest:
        assert (tmp_path / "warc" / row.file).read_bytes() == (
            tmp_path / "warc-again" / row.file).read_bytes()
