"""Operators that judge or measure one text at a time, on rows made up for the tests."""

import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlake.llm import range_coder
from cohortlake.llm.chat_format import conversation_digests, escape, format_conversations, read_turns, unescape
from cohortlake.llm.kneser_ney import CLASSES, CharacterModel, character_grams
from cohortlake.llm.language_id import document_languages, learn_profiles, predict_language
from cohortlake.llm.quality import judge_quality, repeated_lines, repeated_words
from cohortlake.llm.range_coder import decode_blocks, encode_blocks
from cohortlake.llm.token_counts import PieceCounter, read_pieces
from cohortlake.llm.token_ids import TextEncoder, token_index, write_token_ids
from cohortlake.llm.url_filters import judge_urls

DOCS = "doc_id long, text string, lang string, Text_length long"


def greedy_pieces(word, pieces):
    """Longest match first, piece by piece."""
    n = 0
    while word:
        size = next((k for k in range(len(word), 0, -1) if word[:k] in pieces), 0)
        n += 1 if size else len(word[0].encode())
        word = word[size or 1:]
    return n


def test_piece_counts_equal_greedy_matching():
    draw = random.Random(1)
    for _ in range(200):
        pieces = {"".join(draw.choices("abc", k=draw.randint(1, 5))) for _ in range(draw.randint(1, 12))}
        counter = PieceCounter(sorted(pieces | set("ab")))
        for _ in range(20):
            word = "".join(draw.choices("abcdé", k=draw.randint(0, 12)))
            assert counter.count(word) == greedy_pieces(word, pieces | set("ab"))


def test_piece_counts_with_a_public_vocabulary():
    pieces = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    counter, known = PieceCounter(pieces), set(pieces)
    for word in ["▁hello", "▁unbelievably", "▁Zürich", "▁日本語", "▁" + "x" * 300, "▁"]:
        assert counter.count(word) == greedy_pieces(word, known)


def test_language_of_held_out_documents(spark, data_dir):
    truth = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, f"{data_dir}/sf0.01").join(truth, "doc_id").where("held_out")
    right, total = found.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert total > 100 and right / total > 0.97


def test_language_of_odd_texts(spark):
    docs = spark.createDataFrame(
        [(1, "the cat and the dog", "en", 1), (2, "der hund und die katze", "de", 1), (3, None, "en", None),
         (4, "", None, 0), (5, "12 + 3", "de", 6), (None, "the dog", None, 7)], DOCS)
    found = docs.select("doc_id", predict_language(spark, learn_profiles(docs), F.col("text")).alias("p"))
    assert {row["doc_id"]: row["p"]["lang"] for row in found.collect()} == {
        1: "en", 2: "de", 3: "und", 4: "und", 5: "und", None: "en"}
    untaught = docs.select(predict_language(spark, learn_profiles(docs.limit(0)), F.col("text")).alias("p"))
    assert {row["p"]["lang"] for row in untaught.collect()} == {"und"}


def test_repeats_in_a_text():
    assert repeated_words("a b c d a b c".split()) == 6
    assert repeated_words("x x x x".split()) == 4
    assert repeated_words(["a", "b"]) == 0
    assert repeated_lines("a\n\n \na\nb\na") == 2


def test_model_probabilities_add_up():
    grams, n = np.unique(character_grams("the cat sat on the mat. the dog sat on the log." * 3), return_counts=True)
    model = CharacterModel(grams, n)
    for context in (grams[5] // CLASSES, 0, 12345):
        keys = context * CLASSES + np.arange(CLASSES)
        at = np.minimum(np.searchsorted(model.keys, keys), len(model.keys) - 1)
        unseen = model.log_backoff[context] + model.log_lower[keys % CLASSES**3]
        assert np.exp2(np.where(model.keys[at] == keys, model.log_seen[at], unseen)).sum() == pytest.approx(1, abs=1e-3)


def test_quality_of_odd_texts(spark):
    draw = random.Random(2)
    text = lambda: " ".join("".join(draw.choices("etaoin", k=draw.randint(2, 8))) for _ in range(80))
    rows = [(i, text(), "en", 0) for i in range(40)]
    rows += [(100, None, "en", 0), (101, "", None, 0), (102, "few words", "en", 0), (103, "a b c " * 60, "en", 0),
             (104, "".join(f"W{i}## $$Q{i} " for i in range(60)), "en", 0), (100, None, "en", 0)]
    found = judge_quality(spark.createDataFrame(rows, DOCS)).collect()
    assert len(found) == len(rows)
    assert {row["doc_id"] for row in found if row["base_failed"]} == {100, 101, 102, 103}
    assert {row["doc_id"] for row in found if row["kept"]} == set(range(40))


def test_url_verdicts(spark):
    urls = ["http://A.Example.org/es/1?x", "https://www.bad.net/p/?utm_source=a#b", "http://bad.net/p?id=1", "http://x.org",
            None, "no url", "http://good.com/de/", "ftp://notexample.org/es/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    blocked = spark.createDataFrame([("bad.net/p",), ("bad.net/p",), (None,)], "url string")
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("com", "/de/", "block")]
    found = {row["page_id"]: (row["host"], row["path"], row["rule"], row["verdict"]) for row in judge_urls(pages, blocked, rules).collect()}
    assert found == {
        0: ("a.example.org", "/es/1", "example.org/es/", "block"), 1: ("www.bad.net", "/p/", None, "block"),
        2: ("bad.net", "/p", None, "allow"), 3: ("x.org", "", None, "allow"), 4: ("", "", None, "allow"),
        5: ("", "", None, "allow"), 6: ("good.com", "/de/", "com/de/", "block"), 7: ("notexample.org", "/es/", "org/", "allow")}


def test_chat_events_fold_into_messages(spark):
    # Made-up chat events, with turn marks inside texts.
    events = [(1, 1, 0, "delta", "user", "Hi \\</turn>"), (1, 2, 0, "delta", "assistant", "No"),
              (1, 2, 1, "regenerate", "assistant", None), (1, 2, 2, "delta", "assistant", "Ye"),
              (1, 2, 3, "delta", "assistant", "s <turn user>\\"), (1, 3, 0, "delta", "user", "x"),
              (1, 3, 1, "edit", "user", "y"), (2, 1, 0, "delta", None, None)]
    rendered = format_conversations(spark.createDataFrame(
        events, "conv_id long, message int, seq int, event string, role string, text string"))
    texts = {row["conv_id"]: row for row in rendered.collect()}
    assert read_turns(texts[1]["text"]) == [("user", "Hi \\</turn>"), ("assistant", "Yes <turn user>\\"), ("user", "y")]
    assert [unescape(texts[1]["text"][s["start"]:s["end"]]) for s in texts[1]["loss"]] == ["Yes <turn user>\\"]
    assert read_turns(texts[2]["text"]) == [("", "")]
    assert {row["conv_id"]: row["n_turns"] for row in conversation_digests(rendered).collect()} == {1: 3, 2: 1}
    for text in ("\\\\<turn", "</turn>\\", "\\", "a\n</turn>\n"):
        assert unescape(escape(text)) == text and not re.search(r"(?<!\\)</?turn", escape(text))


def test_coded_blocks_round_trip():
    draw = np.random.default_rng(3)
    blocks = [draw.integers(0, 65536, n) for n in (0, 1, 513, 4096)] + [np.zeros(4096, int), draw.zipf(1.3, 2000) % 50257]
    coded = encode_blocks(blocks)
    assert all((found == block).all() for found, block in zip(decode_blocks(coded), blocks, strict=True))
    with pytest.raises(ValueError, match="damaged"):
        decode_blocks([coded[2][:40] + bytes([coded[2][40] ^ 255]) + coded[2][41:]])


def test_blocks_of_all_lengths_are_coded_together(monkeypatch):
    """Each pass over a batch costs as many steps as its longest block has ids."""
    passes, code = [], range_coder._code
    monkeypatch.setattr(range_coder, "_code", lambda *args: (passes.append(1), code(*args)))
    blocks = [np.arange(n) % 50 for n in (3000, 10, 0, 700, 1500)]
    assert all((found == block).all() for found, block in zip(decode_blocks(encode_blocks(blocks)), blocks, strict=True))
    assert len(passes) == 2


def test_words_with_marks_equal_the_tokenizer():
    encoder = TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["end. end, x.! a... b.c. é. it's. 5. .", "U.S. end.\nend. A\0B. c", "end.", "."]
    whole = [found.ids for found in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [list(ids) for ids in encoder.encode_all(texts)] == whole


def test_encoding_many_words_keeps_no_memory():
    encoder = TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoder.encode("first")
    tracemalloc.start()
    for batch in range(10):
        encoder.encode_all([" ".join(f"w{batch}x{number}" for number in range(2000))])
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < 500_000


def test_token_ids_equal_the_tokenizer(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["Plain words here.", "two  blanks \n and\tmore ", "", " lead", "é ü\u00a0x don't <|endoftext|> y", "a\nb c\n"]
    encoder = TextEncoder(path)
    whole = [found.ids for found in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [list(encoder.encode(text)) for text in texts] == whole
    docs = spark.createDataFrame([*enumerate(texts), (9, None), (None, "x")], "doc_id long, text string")
    found = token_index(write_token_ids(docs, str(tmp_path / "ids"), path)).orderBy("start").collect()
    assert [row["doc_id"] for row in found] == [None, *range(6), 9]
    assert [row["n_tokens"] for row in found] == [2, *[len(ids) + 1 for ids in whole], 1]
    assert [row["start"] for row in found] == [0, *np.cumsum([row["n_tokens"] for row in found])[:-1]]
    ids = [encoder.tokenizer.encode("x", add_special_tokens=False).ids, *whole, []]
    assert [row["ids_crc32"] for row in found] == [zlib.crc32(np.array([*own, 2], dtype="<u4").tobytes()) for own in ids]


def test_conversation_ids_survive_a_missing_one(spark):
    """Made-up chat events: large ids stay exact, and events without an id are one conversation."""
    events = spark.createDataFrame(
        [(2**60 + 1, 1, 1, "delta", "user", "a"), (None, 1, 1, "delta", "user", "b"), (None, 1, 2, "delta", None, "c"), (None, 2, 1, "delta", "assistant", "d")],
        "conv_id long, message long, seq long, event string, role string, text string").coalesce(1)
    found = {row["conv_id"]: read_turns(row["text"]) for row in format_conversations(events).collect()}
    assert found == {2**60 + 1: [("user", "a")], None: [("user", "bc"), ("assistant", "d")]}
