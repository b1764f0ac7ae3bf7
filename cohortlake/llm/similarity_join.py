"""Exact similarity join of documents on their word shingles.

Documents link when at least three quarters of their shingles are shared. Similar sets must
share a shingle among their rarest quarter, so only those prefixes are indexed. Frequent
shingles come last in a prefix; where it reaches them, it is extended and pairs of them are
indexed instead of single ones, which fewer documents share. Candidates are then verified.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from ..sources.tables import read_table, save_table
from .batches import small_batches
from .bloom import build_filter, may_contain
from .components import connected_components
from .shingles import (
    BRIEF_WORDS,
    FACTORS,
    brief_sketch,
    least_difference,
    mix,
    parity_sketch,
    set_digest,
    shingle_set,
)

SHARED_PERCENT = 75
FREQUENT = 8  # documents that share a frequent shingle, at least
MAX_FREQUENT = 1 << 21  # so many of the most frequent are told apart; this bounds the broadcast
KEY_BITS = 40  # of a shingle's hash, for telling whether it is frequent
CHUNK = 1 << 20  # shingles counted at a time
BUCKET_KEYS = 1 << 22  # expected in one group when counts are added up
NO_ID = -(1 << 63)
PART_PAIRS = 256  # comparisons with one document in one place
SLICE = 500  # documents turned into sets at a time, which bounds a Python worker's memory

DESCRIBED = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("typical", pa.int64()), ("copy_of", pa.int64()),
                       ("whole", pa.binary()), ("sketch", pa.binary()), ("brief", pa.list_(pa.int64())), ("keys", pa.list_(pa.int64()))])


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE):
            yield batch.slice(start, SLICE)

def _count_chunks(bucket_bits: int):
    """Partial counts of shingle keys, packed by bucket: keys seen once, and others with counts."""
    low_bits = np.uint64(KEY_BITS - bucket_bits)

    def packed(sets: list[np.ndarray]) -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(sets) >> np.uint64(64 - KEY_BITS), return_counts=True)
        buckets = (keys >> low_bits).astype(np.int64)
        found, starts = np.unique(buckets, return_index=True)
        low = (keys & ((np.uint64(1) << low_bits) - np.uint64(1))).astype(np.uint32)
        rows = []
        for bucket, part, n in zip(found, np.split(low, starts[1:]), np.split(counts, starts[1:])):
            rows.append((bucket, part[n == 1].tobytes(), part[n > 1].tobytes(), n[n > 1].astype(np.uint32).tobytes()))
        return pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], ["bucket", "once", "more", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for text in batch["text"]:
                waiting.append(shingle_set(text.as_py()))
                size += len(waiting[-1])
                if size >= CHUNK:
                    yield packed(waiting)
                    waiting, size = [], 0
        if size:
            yield packed(waiting)

    return count


def _add_counts(bucket_bits: int):
    def add(group: pd.DataFrame) -> pd.DataFrame:
        join = lambda column: np.frombuffer(b"".join(group[column]), dtype=np.uint32)
        once, more = join("once"), join("more")
        keys, place = np.unique(np.concatenate([once, more]), return_inverse=True)
        n = np.bincount(place, np.concatenate([np.ones(len(once)), join("counts")]), minlength=len(keys)).astype(int)
        bucket = int(group["bucket"].iloc[0]) << (KEY_BITS - bucket_bits)
        return pd.DataFrame({"key": keys[n >= FREQUENT].astype(np.int64) + bucket, "n": n[n >= FREQUENT]})

    return add


def frequent_shingles(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys of the shingles that many documents share, counted over all ``docs``, and
    how frequent each is, as a power of two.

    Which shingles are here decides only how fast the join is, never its result.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bucket_bits = max(8, math.ceil(math.log2(max(1, size / 5 / BUCKET_KEYS))))
    partial = docs.select("text").mapInArrow(
        _count_chunks(bucket_bits), "bucket long, once binary, more binary, counts binary")
    frequent = save_table(
        partial.groupBy("bucket").applyInPandas(_add_counts(bucket_bits), "key long, n long"), "frequent-shingles")
    least, total = FREQUENT, 0
    steps = frequent.groupBy(F.floor(F.log2("n") * 4).alias("step")).agg(F.count("*").alias("keys"), F.min("n").alias("n"))
    for step in sorted(steps.collect(), key=lambda row: -row["step"]):
        total += step["keys"]
        if total > MAX_FREQUENT:
            break
        least = step["n"]
    else:
        least = FREQUENT
    found = frequent.where(F.col("n") >= least).select("key", F.floor(F.log2("n")).alias("level")).toPandas()
    found = found.sort_values("key")
    return found["key"].to_numpy(np.uint64), found["level"].to_numpy(np.uint8)


def size_band(size: int) -> int:
    """Similar sets lie in the same or in neighbouring bands."""
    return int(math.log(size) / math.log(1.34))


def pair_classes(band: int) -> int:
    """Classes into which a band's frequent shingles fall for pairing; 0: index them singly."""
    return int(1.34**band / 16)


def signatures(shingles: np.ndarray, frequent: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Index keys of a non-empty shingle set; the lowest bit marks those that hold towards
    larger sets too. Two sets that link have a key in common, marked for the smaller one.

    A set of n must share 0.75 n shingles with any partner, and 6/7 n with one at least as
    large. If it must share t, one of them is among its first n - t + 1 in a common order:
    rare ones, then frequent ones by how frequent they are, then by hash. Frequent ones fall
    into classes and are indexed as pairs within a class. Sets can share one of each class
    without sharing a pair, so the prefix grows by one for each class in it.
    """
    keys = shingles >> np.uint64(64 - KEY_BITS)
    common = np.zeros(len(keys), dtype=bool)
    often = shingles[:0]
    if len(frequent):
        places = np.minimum(np.searchsorted(frequent, keys), len(frequent) - 1)
        common = frequent[places] == keys
        often = shingles[common][np.argsort(levels[places[common]], kind="stable")]
    rare = shingles[~common]
    size = len(shingles)
    needed = size + 1 - -(-SHARED_PERCENT * size // 100)
    needed_small = size + 1 - -(-2 * SHARED_PERCENT * size // (100 + SHARED_PERCENT))
    marked = lambda found, small: (found & ~np.uint64(1)) | np.asarray(small).astype(np.uint64)

    found = [marked(rare[:needed], np.arange(min(needed, len(rare))) < needed_small)]
    needed, needed_small = needed - len(rare), needed_small - len(rare)
    if needed <= 0:
        return found[0]
    band = size_band(size)
    for scheme in (band, band - 1):
        classes = pair_classes(scheme)
        if not classes:
            found.append(marked(often[:needed], np.arange(min(needed, len(often))) < needed_small))
            continue
        own = (often >> np.uint64(8)) % np.uint64(classes)
        repeated = np.ones(len(often), dtype=bool)
        repeated[np.unique(own, return_index=True)[1]] = False
        reached = np.cumsum(repeated)
        end = int(np.searchsorted(reached, needed)) + 1
        small_end = int(np.searchsorted(reached, needed_small)) + 1 if needed_small > 0 else 0
        order = np.argsort(own[:end], kind="stable")
        own, taken, small = own[:end][order], often[:end][order], order < small_end
        for step in range(1, len(taken)):
            same = own[step:] == own[:-step]
            if not same.any():
                break
            pairs = mix(taken[:-step][same] * FACTORS[1] + taken[step:][same] * FACTORS[2] + np.uint64(scheme + 2))
            found.append(marked(pairs, (small[:-step] & small[step:])[same]))
    return np.unique(np.concatenate(found))


def typicality(shingles: np.ndarray, frequent: np.ndarray, levels: np.ndarray) -> int:
    """How frequent a set's shingles are on average. Among near copies of one text, each with
    changes of its own, that text stands highest."""
    if not len(frequent):
        return 0
    keys = shingles >> np.uint64(64 - KEY_BITS)
    places = np.minimum(np.searchsorted(frequent, keys), len(frequent) - 1)
    return int(1000 * levels[places[frequent[places] == keys]].sum(dtype=np.int64) // len(keys))


def _describe(frequent: Broadcast):
    """Each document's set size, sketches and index keys. A copy of an earlier set in the same
    task only names that document, so large groups of copies are not indexed over and over."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[bytes, int] = {}

        def row(doc_id: int, text: str | None) -> tuple:
            shingles = shingle_set(text)
            if not len(shingles) or doc_id == NO_ID:
                return doc_id, len(shingles), 0, doc_id, None, None, None, None
            whole = set_digest(shingles)
            first = seen.setdefault(whole, doc_id)
            if first != doc_id:
                return doc_id, len(shingles), 0, first, None, None, None, None
            return (doc_id, len(shingles), typicality(shingles, *frequent.value), doc_id, whole, parity_sketch(shingles), brief_sketch(shingles),
                    signatures(shingles, *frequent.value).view(np.int64))

        for part in _slices(batches):
            rows = [row(doc_id.as_py(), text.as_py()) for doc_id, text in zip(part["doc_id"], part["text"])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), DESCRIBED.types)], DESCRIBED.names)

    return describe


@F.pandas_udf(BooleanType())
def _may_link(size: pd.Series, a: pd.Series, b: pd.Series) -> pd.Series:
    """Whether two sketches allow a link; ``size`` is the sum of both set sizes. Sets link
    when at most a seventh of that sum is in one of them only."""
    return pd.Series([7 * least_difference(x, y) <= n for n, x, y in zip(size, a, b)], dtype=bool)


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The (a, b) whose shingle sets link. Rows come by ``a`` and part; the first of each part
    holds the set of ``a`` itself, the others those it is compared with."""
    own = np.zeros(0, dtype=np.uint64)
    for part in _slices(batches):
        found = []
        for a, b, shingles in zip(part["a"].to_pylist(), part["b"].to_pylist(), part["shingles"]):
            other = np.frombuffer(shingles.as_buffer(), dtype=np.uint64)
            if b is None:
                own = other.copy()
                continue
            shared = len(np.intersect1d(own, other, assume_unique=True))
            if 100 * shared >= SHARED_PERCENT * (len(own) + len(other) - shared):
                found.append((a, b))
        yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*found)] or [pa.array([], pa.int64())] * 2, ["a", "b"])


def _shingle_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in _slices(batches):
        sets = [shingle_set(text.as_py()).tobytes() for text in part["text"]]
        yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(sets, pa.binary())], ["doc_id", "shingles"])


def _verified(pairs: DataFrame, described: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) that really link. Digests tell equal sets and sketches rule most others
    out; shingle sets are made anew from the texts of what is left in doubt, found with a Bloom
    filter and exact joins."""
    sketches = described.where("sketch IS NOT NULL").select("doc_id", "n_shingles", "whole", "sketch")
    for side in ("a", "b"):
        pairs = pairs.join(sketches.toDF(side, f"n_{side}", f"whole_{side}", f"sketch_{side}"), side)
    equal = F.col("whole_a") == F.col("whole_b")
    near = (F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * SHARED_PERCENT)
    near_pairs = save_table(
        pairs.where(near).where(_may_link(F.col("n_a") + F.col("n_b"), "sketch_a", "sketch_b"))
        .select("a", "b", equal.alias("equal")), "pairs")
    possible = near_pairs.where("NOT equal").select("a", "b")
    wanted = possible.select("a").union(possible.select("b")).distinct().toDF("doc_id")
    table = build_filter(wanted, "doc_id")
    sets = docs.where(may_contain(docs.sparkSession, table, F.col("doc_id"))).mapInArrow(
        _shingle_bytes, "doc_id long, shingles binary")
    # A document may be compared with very many others. These are dealt to parts of bounded
    # size, and its own set is sent to each part once.
    parts = possible.groupBy("a").agg(F.ceil(F.count("*") / PART_PAIRS).cast("int").alias("parts"))
    others = possible.join(parts, "a").select(
        F.col("b").alias("doc_id"), "a", F.pmod(F.xxhash64("b"), "parts").cast("int").alias("part"), "b")
    itself = parts.select(F.col("a").alias("doc_id"), "a", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
                          F.lit(None).cast("long").alias("b"))
    compared = others.unionByName(itself).join(sets, "doc_id").select("a", "part", "b", "shingles")
    linked = compared.repartition("a", "part").sortWithinPartitions("a", "part", F.asc_nulls_first("b")).mapInArrow(
        _linked, "a long, b long")
    return linked.union(near_pairs.where("equal").select("a", "b"))


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id
    that links lead to, itself included.

    No link between different texts is lost, whatever the size of a group. First each document
    is compared with one other: for each index key, the document whose text is most typical of
    all is its center, and the center of most of a document's keys is chosen. That joins up
    groups of copies of any size in linear time. Only pairs whose ends are still apart are then compared, and a
    brief sketch in each row rules most of those out inside the join that finds them.

    Texts without words, and null texts, have no shingles and link with nothing. Rows that
    repeat an id are one document to the links; rows without an id link with nothing and have
    a null component. Other columns are not read.
    """
    with small_batches(docs.sparkSession):
        return _grouped(docs, id_col, text_col)


def _grouped(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    spark = docs.sparkSession
    docs = docs.select(F.coalesce(F.col(id_col), F.lit(NO_ID)).cast("long").alias("doc_id"),
                       F.col(text_col).alias("text"))
    frequent = spark.sparkContext.broadcast(frequent_shingles(docs))
    described = save_table(docs.mapInArrow(
        _describe(frequent), "doc_id long, n_shingles long, typical long, copy_of long, whole binary, sketch binary, brief array<long>, keys array<long>"), "shingles")

    # Documents that share one key mostly share many. Keys with the same documents become one
    # group, named by a hash of these; groups that happen to share a name are compared as one.
    of_key = Window.partitionBy("key")
    shared = save_table(
        described.where("keys IS NOT NULL").select(F.explode("keys").alias("marked"), "doc_id", "typical")
        .select(F.shiftright("marked", 1).alias("key"), (F.col("marked") % 2 != 0).alias("small"), "doc_id", "typical")
        .withColumn("first", F.min("doc_id").over(of_key)).withColumn("last", F.max("doc_id").over(of_key))
        .withColumn("any_small", F.max("small").over(of_key))
        .where("first < last AND any_small")
        .select(F.bit_xor(F.xxhash64("doc_id", "small")).over(of_key).alias("group"), "small", "doc_id",
                F.max(F.struct("typical", "doc_id")).over(of_key).alias("center"))
        .groupBy("group", "small", "doc_id", "center").agg(F.count("*").alias("n_keys")), "shared-keys")
    centers = shared.where("center.doc_id <> doc_id").groupBy("doc_id", "center").agg(F.sum("n_keys").alias("n_keys"))
    nearest = centers.groupBy("doc_id").agg(F.max(F.struct("n_keys", "center")).alias("most")).select(
        F.col("most.center.doc_id").alias("a"), "doc_id")
    links = save_table(_verified(nearest.select("a", F.col("doc_id").alias("b")), described, docs), "links")
    groups = connected_components(links)

    members = shared.join(groups.toDF("doc_id", "root"), "doc_id", "left").select(
        "group", "small", "doc_id", F.coalesce("root", "doc_id").alias("root"))
    mixed = members.groupBy("group").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    apart = save_table(members.join(mixed.select("group"), "group", "left_semi")
                       .join(described.select("doc_id", "n_shingles", "brief").where("brief IS NOT NULL"), "doc_id"), "apart")
    smaller = apart.where("small").select("group", F.col("doc_id").alias("a"), F.col("n_shingles").alias("n_a"), F.col("root").alias("root_a"),
                                          F.col("brief").alias("brief_a"))
    larger = apart.select("group", F.col("doc_id").alias("b"), F.col("n_shingles").alias("n_b"), F.col("root").alias("root_b"),
                          F.col("brief").alias("brief_b"))
    differing = sum(F.bit_count(F.col("brief_a")[at].bitwiseXOR(F.col("brief_b")[at])) for at in range(BRIEF_WORDS))
    pairs = smaller.join(larger, "group").where(
        (F.col("root_a") != F.col("root_b")) & (F.col("n_a") <= F.col("n_b"))
        & (F.col("n_a") * 100 >= F.col("n_b") * SHARED_PERCENT) & (7 * differing <= F.col("n_a") + F.col("n_b"))
    ).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    more = _verified(pairs, described, docs)
    copies = described.where("copy_of <> doc_id").select(F.col("copy_of").alias("a"), F.col("doc_id").alias("b"))
    groups = connected_components(links.union(more).union(copies))

    found = described.select("doc_id", "n_shingles").join(groups.toDF("doc_id", "root"), "doc_id", "left")
    known = lambda column: F.when(F.col(column) != NO_ID, F.col(column))
    return found.withColumn("root", F.coalesce("root", "doc_id")).select(
        known("doc_id").alias("doc_id"), "n_shingles", known("root").alias("component_id"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Shingle count and group of near copies of every document."""
    return similar_documents(read_table(spark, root, "documents"))
