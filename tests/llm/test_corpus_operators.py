"""Operators that compare or balance documents, on rows made up for the tests."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cohortlake.llm import decontamination, similarity_join
from cohortlake.llm.components import connected_components
from cohortlake.llm.decontamination import find_leaks
from cohortlake.llm.mixing import mix, rake
from cohortlake.llm.sharding import write_shards
from cohortlake.llm.similarity_join import signatures, similar_documents

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words(draw, n):
    return ["".join(draw.choices("abcdefgh", k=5)) for _ in range(n)]


def near_copies(seed):
    """Texts in groups of exact and near copies that also share a passage."""
    draw = random.Random(seed)
    passage, texts = words(draw, 40), [None, "", " \n", "One two", "one TWO", "one two three"]
    for size in (1, 2, 12, 30):
        base = words(draw, draw.choice([12, 60, 150])) + passage
        for _ in range(size):
            copy = list(base)
            for _ in range(draw.randint(0, 4)):
                copy[draw.randrange(len(copy))] = "edit" + str(draw.random())
            texts.append(" ".join(copy))
    texts += [" ".join(words(draw, 8) + passage) for _ in range(15)]
    return texts


def plain_shingles(text):
    """The shingles as words, not hashes."""
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(found[at:at + 5]) for at in range(max(1, len(found) - 4))} if found else set()


def expected_groups(texts):
    sets = [plain_shingles(text) for text in texts]
    root = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if each == high else each for each in root]
    return {i: (len(sets[i]), root[i]) for i in range(len(texts))}


def test_groups_equal_all_pairs(spark):
    texts = near_copies(4)
    docs = spark.createDataFrame([*enumerate(texts), (None, texts[-1])], "doc_id long, text string").repartition(3)
    found = {row[0]: (row[1], row[2]) for row in similar_documents(docs).collect()}
    assert found.pop(None) == (len(plain_shingles(texts[-1])), None)
    assert found == expected_groups(texts)


def test_linked_sets_share_a_marked_key():
    draw = np.random.default_rng(5)
    for _ in range(300):
        size = int(draw.integers(1, 400))
        a = draw.integers(1, 2**63, size).astype(np.uint64)
        b = np.unique(np.r_[a[draw.random(size) > 0.15], draw.integers(1, 2**63, size // 8).astype(np.uint64)])
        a = np.unique(a)
        shared = len(np.intersect1d(a, b))
        if 100 * shared < 75 * (len(a) + len(b) - shared):
            continue
        frequent = np.unique(a[draw.random(len(a)) > draw.random()] >> np.uint64(24))
        levels = (frequent % np.uint64(5)).astype(np.uint8)
        small, large = sorted((a, b), key=len)
        keys, others = signatures(small, frequent, levels), signatures(large, frequent, levels)
        assert len(np.intersect1d(keys[keys % 2 == 1] >> np.uint64(1), others >> np.uint64(1)))


def test_leaked_questions(spark):
    question = "Tom has 12 apples and gives 5 of them to his friend Anna before he walks 3 km home with Tom."
    changed = "Ben has 40 apples and gives 7 of them to his friend Lucy before he walks 9 km home with Ben."
    broken = changed.replace("with Ben", "with Max").replace("Ben has", "so Ben has")
    other = "A quite different text about the weather and the sea that shares no longer passage with any question."
    docs = [(1, "Intro words. " + question + " The end.", 0), (2, "so " + changed.replace("Ben has", "Ben has"), 0), (3, other, 0),
            (4, None, 0), (5, "", 0), (6, "x what is up y", 0), (7, broken, 0)]
    items = [(10, "now " + question, 1), (11, None, 1), (12, "what is up", 1), (10, "now " + question, 1), (13, " ", 1)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, item_id int")
    items = spark.createDataFrame(items, "item_id long, text string, doc_id int")
    found = {(row["doc_id"], row["item_id"]): row["changed"] for row in find_leaks(docs, items).collect()}
    assert found == {(1, 10): False, (2, 10): True, (6, 12): False}
    assert find_leaks(docs.limit(0), items).count() == find_leaks(docs, items.limit(0)).count() == 0


@pytest.mark.parametrize("sent_keys", [0, 1 << 21])
def test_large_benchmarks_find_the_same_leaks(spark, monkeypatch, sent_keys):
    """With every number of benchmark windows, though ids are shared or missing."""
    draw = random.Random(9)
    items = [(i, " ".join(words(draw, 20))) for i in range(6)] + [(6, "what is up")]
    docs = [(i // 2, " ".join([*words(draw, i), items[i % 7][1], *words(draw, 5)])) for i in range(14)]
    docs += [(None, items[3][1]), (None, "no question"), (3, None), (4, "short")]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    items = spark.createDataFrame(items, "item_id long, text string")
    expected = sorted(map(repr, find_leaks(docs, items).collect()))
    assert len(expected) == 15
    monkeypatch.setattr(decontamination, "MAX_LISTED", 0)
    monkeypatch.setattr(decontamination, "MAX_SENT_KEYS", sent_keys)
    assert sorted(map(repr, find_leaks(docs, items).collect())) == expected


def leaks_of(spark, pairs):
    """For each (question, document) whether the question is found, and found changed."""
    items = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(pairs)], "item_id int, text string")
    docs = spark.createDataFrame([(i, doc) for i, (_, doc) in enumerate(pairs)], "doc_id int, text string")
    found = {row["doc_id"]: row["changed"] for row in find_leaks(docs, items).where("doc_id = item_id").collect()}
    return [found.get(i) for i in range(len(pairs))]


def test_leaked_questions_full_of_numbers(spark):
    short = "Sort 8 3 9 1 7 in ascending order."
    long = "which of these numbers is the largest one here: 4 8 15 16 23 42 99 and 7"
    assert leaks_of(spark, [
        (short, f"Exercise one. {short} Then rest."),
        (short, "Exercise one. Sort 8 3 9 1 6 in descending order. Then rest."),
        (long, f"so {long} indeed"),
        (long, "so " + long.replace("15 16 23 42", "51 61 32 24") + " indeed"),
        ("add 1 2 3 4 5 6 7 8 9 10 11 12 13 14 to the list", "we count 1 2 3 4 5 6 7 8 9 and stop"),
    ]) == [False, None, False, True, None]


def test_leaked_questions_that_start_with_a_name(spark):
    apples = "Tom has 5 apples. Anna has 3 more apples than Tom. Ben has twice as many as Anna. How many apples do they have?"
    renamed = apples.replace("Tom", "Max").replace("Anna", "Lucy").replace("Ben", "Paul")
    capital = "What is the capital city of the state of Ohio?"
    assert leaks_of(spark, [
        (apples, renamed), (apples, f"Some heading\n{renamed}"), (apples, renamed.replace("than Max", "than Paul")),
        (capital, f"Geography quiz\n{capital} Columbus."), (capital, capital.lower()),
    ]) == [True, True, None, False, False]


def test_leaked_questions_with_other_amounts(spark):
    prices = ("a shop sells a coat for $25 and a hat for €8.50 while the scarf is -$5 off, "
              "so how much do all three cost?")
    other = prices.replace("$25", "$310").replace("€8.50", "€99").replace("-$5", "-$12")
    assert leaks_of(spark, [(prices, other), (prices, prices), (prices, prices.replace("$25", "€25"))]) == [True, False, True]


def test_raking_meets_all_targets(spark):
    totals = np.random.default_rng(6).random((4, 3, 2)) + 0.1
    targets = [np.array([0.1, 0.2, 0.3, 0.4]), np.array([0.5, 0.3, 0.2]), np.array([0.7, 0.3])]
    cells = spark.createDataFrame([(*map(int, at), float(n)) for at, n in np.ndenumerate(totals)],
                                  "a int, b int, c int, tokens double")
    tables = {name: spark.createDataFrame([*enumerate(map(float, target))], f"{name} int, share double")
              for name, target in zip("abc", targets)}
    fitted = np.zeros_like(totals)
    for a, b, c, tokens, weight in rake(cells, tables, kept=0.1).collect():
        fitted[a, b, c] = tokens * weight
    for axis, target in enumerate(targets):
        shares = fitted.sum(axis=tuple({0, 1, 2} - {axis})) / (0.1 * totals.sum())
        assert shares == pytest.approx(target, abs=1e-4)


def test_equal_sources_have_equal_weights(spark):
    rows = [(i, "some words here", "en", f"s{i % 500}", 1) for i in range(1000)]
    found = mix(spark.createDataFrame(rows, DOCS)).agg(F.min("weight"), F.max("weight")).first()
    assert found[0] == pytest.approx(found[1]) == pytest.approx(0.6)


def test_mix_of_odd_rows(spark):
    rows = [(i, "some words here", "en" if i % 4 else "de", None if i % 7 else "s", 1) for i in range(400)] + [(None,) * 5]
    found = mix(spark.createDataFrame(rows, DOCS))
    assert found.count() == 401 and found.where("probability NOT BETWEEN 0 AND 1").count() == 0
    by_lang = {row[0]: row[1] for row in found.groupBy("lang").agg(F.avg("probability")).collect()}
    assert by_lang["de"] > by_lang["en"]
    assert mix(spark.createDataFrame([], DOCS)).count() == 0


def test_rare_value_does_not_thin_out_the_mix(spark):
    rows = [(i, "some words here " * 5, "en" if i % 4 else "de", f"s{i % 3}", 1) for i in range(3000)]
    rare = (3000, "one tiny text", "xx", "new", 1)
    share = lambda rows: mix(spark.createDataFrame(rows, DOCS)).agg(F.avg("probability")).first()[0]
    assert share(rows) == pytest.approx(0.6, abs=0.01)
    assert share([*rows, rare]) == pytest.approx(share(rows), abs=0.01)


def test_shards_hold_every_row_once(spark, tmp_path):
    rows = [(i, "x" * (i % 50), None, None, 7) for i in range(333)] + [(5, "twice", None, None, None)] * 2 + [(None,) * 5]
    docs = spark.createDataFrame(rows, DOCS).withColumn("slot", F.lit("old"))
    written = write_shards(docs, str(tmp_path / "a"), shards=5, bucket_bytes=2000)
    found = written.groupBy("shard").agg(F.count("*"), F.min("slot"), F.max("slot"), F.countDistinct("slot")).collect()
    assert sorted(row[1] for row in found) == [67, 67, 67, 67, 68]
    assert all(row[2] == 0 and row[3] + 1 == row[4] == row[1] for row in found)
    assert sorted(map(repr, (tuple(row) for row in written.select(*DOCS.split()[::2]).collect()))) == sorted(map(repr, rows))
    assert write_shards(docs.limit(0), str(tmp_path / "b")).count() == 0


def test_pipeline_keeps_only_what_each_stage_allows(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    shards = corpus_pipeline.run(spark, folder)
    assert 0 < shards.count() < docs.count()
    assert shards.join(docs, ["doc_id", "text"], "left_anti").count() == 0
    assert shards.groupBy("text").count().where("count > 1").count() == 0
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0


def test_brief_sketches_never_overstate_a_difference():
    from cohortlake.llm.shingles import brief_sketch

    draw = np.random.default_rng(5)
    for size in (1, 40, 900, 20000):
        a = np.unique(draw.integers(0, 1 << 63, size, dtype=np.uint64))
        b = np.union1d(a[len(a) // 3:], draw.integers(0, 1 << 63, size // 4, dtype=np.uint64))
        differing = int(np.bitwise_count((brief_sketch(a) ^ brief_sketch(b)).view(np.uint64)).sum())
        assert differing <= len(np.setxor1d(a, b))
        assert not (brief_sketch(a) ^ brief_sketch(a)).any()


@pytest.mark.parametrize("item, text", [("Berlin", "We met Anna in June."), ("Tom has 5 apples", "Anna has 12 apples")])
def test_short_questions_match_only_word_for_word(spark, item, text):
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    docs = spark.createDataFrame([(1, text), (2, f"So {item}, they say.")], "doc_id long, text string")
    assert [row["doc_id"] for row in find_leaks(docs, items).collect()] == [2]


def test_shards_of_any_column_names(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a", 5, 6), (2, None, 7, 8)], "doc_id long, text string, at long, `row` long")
    found = write_shards(rows, str(tmp_path / "shards"), 2)
    assert sorted(tuple(row)[:4] for row in found.select("doc_id", "text", "at", "row").collect()) == [(1, "a", 5, 6), (2, None, 7, 8)]


def test_pipeline_stages_on_odd_rows(spark, tmp_path):
    """Documents with missing or shared ids, and columns named like those that stages derive."""
    draw = random.Random(2)
    first, second, question = (" ".join(words(draw, 40)) for _ in range(3))
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame(
        [(None, first, "t1"), (None, first, "t2"), (7, first, "t3"), (7, second, "t4"), (8, second + " end", "t5"), (None, "See: " + question, "t6"),
         (None, None, "t7")], "doc_id long, text string, topic string").withColumns(
        {"lang": F.lit("en"), "source": F.lit("s"), "n_chars": F.lit(1), "weight": F.lit(0.5), "at": F.lit(3)})
    stages = dict(corpus_pipeline.STAGES)
    distinct = stages["near copies"](spark, docs, str(tmp_path))
    assert distinct.columns == docs.columns
    assert sorted(str(row["text"])[:20] for row in distinct.collect()) == sorted(["None", first[:20], second[:20], "See: " + question[:15]])
    clean = stages["benchmarks"](spark, docs, str(tmp_path))
    assert sorted(row["topic"] for row in clean.collect()) == ["t1", "t2", "t3", "t4", "t5", "t7"]
    mixed = stages["mix"](spark, docs, str(tmp_path))
    assert mixed.columns == docs.columns and mixed.exceptAll(docs).isEmpty()
    assert stages["shards"](spark, docs, str(tmp_path)).drop("shard", "slot").exceptAll(docs).isEmpty()


def test_near_copies_are_first_compared_with_their_common_source(spark, monkeypatch):
    # Made-up texts: each copy links with the source, which has the largest id, but not with another copy.
    words = [f"w{place}" for place in range(200)]
    copies = [(number, " ".join(f"c{number}" if place % 50 == number else word for place, word in enumerate(words)))
              for number in range(20)]
    rounds = []
    monkeypatch.setattr(similarity_join, "connected_components",
                        lambda links: rounds.append(links.count()) or connected_components(links))
    found = similar_documents(spark.createDataFrame([*copies, (99, " ".join(words))], "doc_id long, text string"))
    assert {row["component_id"] for row in found.collect()} == {0}
    assert rounds[0] == len(copies)
