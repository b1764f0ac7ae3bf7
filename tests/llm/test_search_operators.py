"""Search and compression of texts and vectors, against versions that compare everything."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlake.llm.lexical_search import best_documents
from cohortlake.llm.nearest_vectors import highest_products
from cohortlake.llm.vector_codes import compress, nearest_entries

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
VECTORS = "vec_id long, embedding array<float>, label int, id string, vector int, code string"


def terms(text):
    return [re.sub("[A-Z]", lambda letter: letter[0].lower(), term) for term in TERM.findall(text or "")]


def expected_ranking(docs, items, count=20):
    """Every document scored for every item."""
    texts = {doc_id: Counter(terms(text)) for doc_id, text in docs if terms(text)}
    n, total = len(texts), sum(words.total() for words in texts.values())
    held = Counter(term for words in texts.values() for term in words)
    found = []
    for item_id, text in items:
        scores = []
        for doc_id, words in texts.items():
            m = 75 + 25 * words.total() * n // total
            score = 0
            for term in terms(text):
                tf, df = words[term], held[term]
                score += math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) * (10**9 * tf // (1000 * tf + 12 * m))
            if score > 0:
                scores.append((-score, doc_id))
        found += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:count], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    words = [draw.choice("abcdé") + draw.choice("xyzßK") * draw.randint(1, 3) for _ in range(60)]
    docs = [(None if i == 7 else " ,".join(draw.choices(words, k=draw.choice([1, 5, 20, 200])))) for i in range(150)]
    docs += [docs[3]] * 40 + ["", "-- !", "Ax\x00AX zz", "ax " * 30000]
    items = [(i, " ".join(draw.choices(words, k=draw.randint(1, 12)))) for i in range(12)]
    return list(enumerate(docs)), [*items, (12, None), (13, "..."), (14, "unknownword"), (15, docs[3])]


@pytest.mark.parametrize("block, expanded", [(1 << 18, 1 << 20), (20, 50)])
def test_best_documents_equal_full_scoring(spark, texts, monkeypatch, block, expanded):
    monkeypatch.setattr("cohortlake.llm.lexical_search.BLOCK_ENTRIES", block)
    monkeypatch.setattr("cohortlake.llm.lexical_search.EXPANDED", expanded)
    docs, items = texts
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("size", F.lit("odd")).repartition(5)
    found = best_documents(table, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == expected_ranking(docs, items)


def test_lexical_search_of_odd_rows(spark):
    docs = spark.createDataFrame([(None, "one two"), (2, "one two"), (2, "one two"), (3, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one"), (1, "one"), (None, "two")], "item_id long, text string")
    found = best_documents(docs, items).orderBy("item_id", "rank").collect()
    assert [(row["item_id"], row["rank"], row["doc_id"]) for row in found] == [
        (None, 1, None), (None, 2, 2), (None, 3, 2), (1, 1, None), (1, 2, 2), (1, 3, 2)]
    assert best_documents(docs.limit(0), items).isEmpty()
    assert best_documents(docs, items.limit(0)).isEmpty()


@pytest.fixture(scope="module")
def vectors(spark):
    draw = np.random.default_rng(8)
    near = draw.normal(size=(6, 32))
    rows = [near[i % 6] + draw.normal(size=32) * draw.choice([0.05, 0.5]) for i in range(600)]
    rows[50:90] = [rows[50]] * 40
    rows = [row.astype(np.float32).tolist() for row in rows]
    rows[5], rows[20], rows[40], rows[60] = None, [None] * 32, [math.nan] * 32, [math.inf] + [0.0] * 31
    return [(i, row, None if i % 7 == 0 else i % 5, "x", i, "y") for i, row in enumerate(rows)]


def usable_rows(vectors, scale):
    rows = [(row[0], row[1], row[2]) for row in vectors if row[1] and None not in row[1] and np.isfinite(row[1]).all()]
    ids, values, labels = zip(*rows)
    return np.array(ids), np.floor(np.array(values) * scale).astype(int), labels


@pytest.mark.parametrize("numbers", [1 << 18, 640])
def test_highest_products_equal_all_pairs(spark, vectors, monkeypatch, numbers):
    monkeypatch.setattr("cohortlake.llm.nearest_vectors.ANNULUS_NUMBERS", numbers)
    ids, values, _ = usable_rows(vectors, 64)
    expected = []
    for query in np.flatnonzero(ids % 20 == 0):
        scores = sorted((-int(values[query] @ values[other]), int(ids[other])) for other in range(len(ids)) if other != query)
        expected += [(int(ids[query]), rank, other, -score) for rank, (score, other) in enumerate(scores[:20], 1)]
    found = highest_products(spark.createDataFrame(vectors, VECTORS).repartition(4), F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_vector_search_of_odd_rows(spark):
    table = spark.createDataFrame(
        [(0, [1.0, 1.0]), (1, [1.0]), (1, [1.0]), (2, []), (None, [9.0, 9.0])], "vec_id long, embedding array<float>")
    found = highest_products(table, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [tuple(row) for row in found] == [(0, 1, 1, 4096), (0, 2, 1, 4096), (0, 3, 2, 0)]
    assert highest_products(table.limit(0), F.col("vec_id") == 0).isEmpty()


def expected_codes(vectors):
    """Codebooks of 16 parts learned by comparing every part with every entry."""
    ids, values, labels = usable_rows(vectors, 256)
    parts = values.reshape(len(values), 16, -1)
    books = parts[np.argsort(ids)[:64]].copy()
    far = lambda: ((parts[:, None] - books[None]) ** 2).sum(axis=3)
    for _ in range(2):
        nearest = far().argmin(axis=1)
        for part in range(16):
            for entry in range(64):
                own = parts[nearest[:, part] == entry, part]
                if len(own):
                    books[entry, part] = own.sum(axis=0) // len(own)
    codes, errors = far().argmin(axis=1), far().min(axis=1).sum(axis=1)
    numbers = ",".join(str(x) for part in range(16) for entry in range(64) for x in books[entry, part])
    digest = hashlib.sha256(numbers.encode()).hexdigest()
    by_label = {label: sum(int(e) for e, own in zip(errors, labels) if own == label) for label in labels}
    return sorted((int(i), "".join(f"{c:02x}" for c in code), int(e), by_label[label], digest)
                  for i, code, e, label in zip(ids, codes, errors, labels))


def test_vector_codes_equal_full_comparison(spark, vectors, monkeypatch):
    monkeypatch.setattr("cohortlake.llm.vector_codes.SUBTREE", 10)
    found = compress(spark.createDataFrame(vectors, VECTORS).repartition(4))
    assert sorted(map(tuple, found.collect())) == expected_codes(vectors)


def test_vector_codes_of_odd_rows(spark):
    table = spark.createDataFrame([(0, [1.0], None), (None, [0.5], None), (0, [1.0], 3), (4, None, 3)],
                                  "vec_id long, embedding array<float>, label int")
    found = compress(table).orderBy(F.asc_nulls_last("vec_id"), "label_error").collect()
    assert [(row["vec_id"], row["error"], row["label_error"]) for row in found] == [(0, 0, 0), (0, 0, 0), (None, 0, 0)]
    assert compress(table.limit(0)).isEmpty()


def test_equally_near_entries():
    parts, entries = np.array([[0, 0], [0, 4], [9, 9]]), np.array([[0, 3], [0, 1], [0, 3]])
    found, errors = nearest_entries(parts, entries)
    assert found.tolist() == [1, 0, 0] and errors.tolist() == [1, 1, 117]
