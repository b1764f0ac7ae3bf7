"""Jobs over whole tables against plain Python that follows their definitions word for word."""

import re
import zlib
from collections import Counter

import pytest

from cohortlake.llm.decontamination import leaked_documents
from cohortlake.llm.quality import document_quality
from cohortlake.llm.sharding import sharded_documents
from cohortlake.llm.url_filters import judged_pages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {row["doc_id"]: row["text"] for row in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def test_shards_of_all_documents(spark, folder, texts):
    found = sharded_documents(spark, folder).collect()
    data = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    assert {row["doc_id"]: (row["size"], row["text_crc32"]) for row in found} == {
        doc_id: (len(each) + 1, zlib.crc32(each)) for doc_id, each in data.items()}
    sizes = Counter(row["shard"] for row in found)
    assert set(sizes) == set(range(16)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert {(row["shard"], row["slot"]) for row in found} == {(shard, slot) for shard, n in sizes.items() for slot in range(n)}


def test_rules_of_all_pages(spark, folder):
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
    urls = {row["page_id"]: row["url"] for row in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    for row in judged_pages(spark, folder).collect():
        rest = (urls[row["page_id"]] or "").partition("://")[2]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host):])[0]
        host = host.lower()
        fitting = [rule for rule in rules if path.startswith(rule[rule.index("/"):])
                   and f".{host}".endswith("." + rule[:rule.index("/")])]
        rule = max(fitting, key=len, default=None)
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule)
        assert row["verdict"] == rules[rule] if rule else row["verdict"] in ("allow", "block")


def base_statistics(text):
    found = WORD.findall(text or "")
    windows = [tuple(found[at:at + 3]) for at in range(len(found) - 2)]
    seen = Counter(windows)
    repeated = {at + step for at, window in enumerate(windows) if seen[window] > 1 for step in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(repeated), len(found) < 50 or 100 * len(repeated) > 50 * len(found))


def test_quality_of_all_documents(spark, folder, texts):
    found = document_quality(spark, folder).collect()
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert {row["doc_id"]: tuple(row[name] for name in columns) for row in found} == {
        doc_id: base_statistics(text) for doc_id, text in texts.items()}
    assert not any(row["kept"] and row["base_failed"] for row in found)
    passed = [row["kept"] for row in found if not row["base_failed"]]
    assert sum(passed) > 0.8 * len(passed)


def test_copied_questions_in_all_documents(spark, folder, texts):
    """Whoever copies thirteen words in a row from a question is found."""
    runs = lambda text: {tuple(each[at:at + 13]) for each in [(text or "").lower().split()] for at in range(len(each) - 12)}
    items = {row["item_id"]: runs(row["text"]) for row in spark.read.parquet(f"{folder}/benchmark.parquet").collect()}
    copied = {(doc_id, item_id) for doc_id, text in texts.items() for item_id, own in items.items() if own & runs(text)}
    found = {(row["doc_id"], row["item_id"]) for row in leaked_documents(spark, folder).collect()}
    assert copied and copied <= found
