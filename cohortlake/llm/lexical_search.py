"""Ranked search of whole documents by the terms they share with an item.

Documents of equal length class form a stratum. There a term's score depends only on how often
it occurs, so it is computed once for each frequency, and the highest frequencies bound what any
document of the stratum can score. Strata are visited by that bound, and left out for the items
that already have enough better matches.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table, save_table

NEAREST = 20
BLOCK_ENTRIES = 1 << 18  # different terms in the items that are searched together
EXPANDED = 1 << 20  # postings scored at a time
NO_ID = -(1 << 63)

# Each byte of a UTF-8 text as it counts for terms: ASCII letters in lower case, digits and all
# other characters beyond ASCII stay, everything else is a blank.
TERM_BYTES = bytes(byte if byte > 127 or chr(byte).isalnum() else 32 for byte in bytes(range(256)).lower())


def split_terms(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(TERM_BYTES).split()


def _item_blocks(items: DataFrame) -> Iterator[list[tuple[int, Counter]]]:
    """Items with their terms, a bounded number at a time."""
    block, size = [], 0
    for row in items.toLocalIterator():
        terms = sum((Counter(split_terms(text.encode())) for text in row["texts"]), Counter())
        if block and size + len(terms) > BLOCK_ENTRIES:
            yield block
            block, size = [], 0
        block.append((row["item_id"], terms))
        size += len(terms)
    yield block


def _postings(numbers: Broadcast):
    """How often each document holds each of the numbered terms, and its number of all terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, times, ends = [], [], [], [0]
            for text in batch["text"].cast(pa.binary()):
                found = Counter(split_terms(text.as_py()))
                sizes.append(found.total())
                for term in found.keys() & numbers.value.keys():
                    terms.append(numbers.value[term])
                    times.append(found[term])
                ends.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int32())) for values in (terms, times)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), *lists],
                                             ["doc_id", "size", "terms", "times"])

    return count


def _holders(n_terms: int):
    """How many documents hold each term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(n_terms, dtype=np.int64)
        for batch in batches:
            held += np.bincount(batch["terms"].flatten().to_numpy(), minlength=n_terms)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(held)), pa.array(held[held > 0])], ["term", "n"])

    return count


class _Stratum:
    """Postings of documents with the same normaliser, by term and then by frequency."""

    def __init__(self, normaliser: int, ids: np.ndarray, lengths: np.ndarray, terms: np.ndarray, times: np.ndarray,
                 entries: np.ndarray):
        order = np.lexsort((times, terms))
        self.ids, self.docs = ids, np.repeat(np.arange(len(ids)), lengths)[order]
        different, place = np.unique(times[order], return_inverse=True)
        self.impacts = (1_000_000_000 * different // (1000 * different + 12 * normaliser))[place]
        self.starts = np.searchsorted(terms[order], entries)
        self.held = np.searchsorted(terms[order], entries, side="right") - self.starts

    def bounds(self, owners: np.ndarray, weights: np.ndarray, n_items: int) -> np.ndarray:
        """What a document of this stratum can score at most, for each item."""
        highest = np.where(self.held > 0, self.impacts[self.starts + self.held - 1], 0)
        return np.bincount(owners, weights * highest, minlength=n_items)


class _Best:
    """The best matches of each item so far."""

    def __init__(self, n_items: int, count: int):
        self.count, self.least = count, np.zeros(n_items)
        self.items, self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)

    def add(self, items: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in a matrix of scores, with a row for each of ``items`` and a column for each of ``ids``."""
        least = self.least[items]
        if len(ids) > self.count:
            least = np.maximum(least, np.partition(scores, -self.count, axis=1)[:, -self.count])
        row, column = np.nonzero((scores >= least[:, None]) & (scores > 0))
        merged = [np.r_[old, new] for old, new in (
            (self.items, items[row]), (self.scores, scores[row, column]), (self.ids, ids[column]))]
        order = np.lexsort((merged[2], -merged[1], merged[0]))
        owners = merged[0][order]
        place = np.arange(len(order)) - np.searchsorted(owners, owners)
        self.items, self.scores, self.ids = (values[order][place < self.count] for values in merged)
        last = order[place == self.count - 1]
        self.least[merged[0][last]] = merged[1][last]


def _visit(stratum: _Stratum, visited: np.ndarray, owners: np.ndarray, weights: np.ndarray, best: _Best) -> None:
    """Score the documents of a stratum for the items marked in ``visited``, a few items at a time."""
    size, items = len(stratum.ids), np.flatnonzero(visited)
    cost = np.cumsum(np.bincount(owners, stratum.held, minlength=len(visited))[items] + size)
    entries = np.flatnonzero(visited[owners] & (stratum.held > 0))
    for own in np.split(items, np.flatnonzero(np.diff(cost // EXPANDED)) + 1) if len(items) else []:
        taken = entries[slice(*np.searchsorted(owners[entries], [own[0], own[-1] + 1]))]
        held = stratum.held[taken]
        place = np.arange(held.sum()) + np.repeat(stratum.starts[taken] - np.cumsum(held) + held, held)
        cell = np.repeat(np.searchsorted(own, owners[taken]), held) * size + stratum.docs[place]
        scores = np.bincount(cell, np.repeat(weights[taken], held) * stratum.impacts[place], minlength=len(own) * size)
        best.add(own, scores.reshape(len(own), size), stratum.ids)


def _search(query: Broadcast, count: int):
    """The best matches of all items among the documents of a task, which come by normaliser."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_items, owners, entries, weights = query.value
        best = _Best(n_items, count)
        for batch in batches:
            normalisers, ids = batch["normaliser"].to_numpy(), batch["doc_id"].to_numpy()
            lengths = batch["terms"].value_lengths().to_numpy()
            terms, times = batch["terms"].flatten().to_numpy(), batch["times"].flatten().to_numpy().astype(np.int64)
            starts, ends = np.r_[0, np.flatnonzero(np.diff(normalisers)) + 1], np.cumsum(lengths)
            strata = []
            for start, end in zip(starts, [*starts[1:], len(ids)] if len(ids) else []):
                own = slice(ends[start] - lengths[start], ends[end - 1])
                strata.append(_Stratum(int(normalisers[start]), ids[start:end], lengths[start:end], terms[own], times[own], entries))
            bounds = [stratum.bounds(owners, weights, n_items) for stratum in strata]
            for at in sorted(range(len(strata)), key=lambda at: -bounds[at].sum()):
                visited = (bounds[at] > 0) & (bounds[at] >= best.least)
                _visit(strata[at], visited, owners, weights, best)
        yield pa.RecordBatch.from_arrays(
            [pa.array(best.items), pa.array(best.ids), pa.array(best.scores.astype(np.int64))], ["item", "doc_id", "score"])

    return search


def _best_of_block(docs: DataFrame, block: list[tuple[int, Counter]], count: int) -> DataFrame:
    spark = docs.sparkSession
    numbers = {term: number for number, term in enumerate(sorted({term for _, terms in block for term in terms}))}
    counted = save_table(docs.mapInArrow(
        _postings(spark.sparkContext.broadcast(numbers)), "doc_id long, size long, terms array<int>, times array<int>"), "postings")
    n_docs, n_terms = counted.where("size > 0").agg(F.count("*"), F.sum("size")).first()
    held = np.zeros(len(numbers), dtype=np.int64)
    for term, n in (counted.select("terms").mapInArrow(_holders(len(numbers)), "term long, n long")
                    .groupBy("term").agg(F.sum("n")).collect()):
        held[term] = n
    weight = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held.tolist()]
    entries = [(item, numbers[term], times * weight[numbers[term]])
               for item, (_, terms) in enumerate(block) for term, times in terms.items()]
    owners, terms, weights = np.array(entries, dtype=np.int64).reshape(-1, 3).T
    query = spark.sparkContext.broadcast((len(block), owners, terms, weights))

    index = (counted.where(F.size("terms") > 0)
             .withColumn("normaliser", F.expr(f"75 + (25 * size * {n_docs}L) div {n_terms or 1}L"))
             .repartitionByRange("normaliser", "doc_id").sortWithinPartitions("normaliser"))
    names = spark.createDataFrame([(item, item_id) for item, (item_id, _) in enumerate(block)], "item long, item_id long")
    found = index.mapInArrow(_search(query, count), "item long, doc_id long, score long")
    best = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count).join(names, "item").select(
        "item_id", "rank", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"), "score")


def best_documents(docs: DataFrame, items: DataFrame, count: int = NEAREST, id_col: str = "doc_id",
                   item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """The ``count`` documents with the highest scores above 0 for each item: item_id, rank, doc_id
    and score, smaller ids first among equal scores.

    A term is a run of letters, digits and characters beyond ASCII; A-Z are lower-cased. Rare
    terms weigh more, further occurrences add less, and long documents score lower. Null and
    empty texts have no terms: such documents are not found or counted, and such items find
    nothing. All texts of rows that share an item id are one item, each different text once.
    Repeated documents each have a rank; those without an id come first among equals. Other
    columns are not read.
    """
    docs = docs.select(F.coalesce(F.col(id_col), F.lit(NO_ID)).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    asked = items.groupBy(F.col(item_col).cast("long").alias("item_id")).agg(F.sort_array(F.collect_set(text_col)).alias("texts"))
    found = [_best_of_block(docs, block, count) for block in _item_blocks(asked)]
    together = found[0]
    for more in found[1:]:
        together = together.unionByName(more)
    return together


def documents_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents closest to each benchmark item."""
    return best_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
