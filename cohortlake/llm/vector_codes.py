"""Vectors compressed to a few bytes: each part is named by the nearest entry of a codebook.

Codebooks are learned in whole numbers, so a result is the same on every cluster. The distinct
parts of a batch are a trie over their components: parts that begin alike share the distances
to all entries that these components add up to.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.merge import broadcast_if_small
from ..sources.tables import read_table, save_table
from .vectors import dimension, scaled_matrix, usable

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
SUBTREE = 1024  # parts below a node of the trie that are expanded level by level
SLICE = 8192  # vectors handled together


def _expand(parts: np.ndarray, level: int, shared: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Distances of sorted ``parts`` that agree below ``level``, where they have ``shared``."""
    differs = np.zeros(len(parts), dtype=bool)
    differs[0] = True
    distances, node = shared[None], np.zeros(len(parts), dtype=np.int64)
    for at in range(level, parts.shape[1]):
        differs[1:] |= parts[1:, at] != parts[:-1, at]
        heads = np.flatnonzero(differs)
        distances = distances[node[heads]] + (parts[heads, at, None] - entries[:, at]) ** 2
        node = np.cumsum(differs) - 1
    return distances[node]


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry (the first of equally near ones) and squared distance of each
    of ``parts``, which are distinct and sorted by their components."""
    found, errors = np.zeros((2, len(parts)), dtype=np.int64)

    def visit(start: int, end: int, level: int, shared: np.ndarray) -> None:
        """Go depth-first through the parts from ``start`` to ``end``."""
        if end - start <= SUBTREE or level == parts.shape[1]:
            distances = _expand(parts[start:end], level, shared, entries)
            found[start:end] = distances.argmin(axis=1)
            errors[start:end] = distances.min(axis=1)
            return
        values, starts = np.unique(parts[start:end, level], return_index=True)
        for value, child, after in zip(values, starts, [*starts[1:], end - start]):
            visit(start + child, start + after, level + 1, shared + (value - entries[:, level]) ** 2)

    if len(parts):
        visit(0, len(parts), 0, np.zeros(len(entries), dtype=np.int64))
    return found, errors


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE):
            yield batch.slice(start, SLICE)


def _part_sums(books: Broadcast, scale: int):
    """How many parts each entry is nearest to, and the sums of their components."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(books.value), np.zeros(books.value.shape[:2], dtype=np.int64)
        for batch in _slices(batches):
            matrix = scaled_matrix(batch["vector"], sums.shape[0] * sums.shape[2], scale)
            for part, columns in enumerate(np.split(matrix, len(sums), axis=1)):
                distinct, repeats = np.unique(columns, axis=0, return_counts=True)
                entry, _ = nearest_entries(distinct, books.value[part])
                np.add.at(sums[part], entry, distinct * repeats[:, None])
                np.add.at(counts[part], entry, repeats)
        used = np.flatnonzero(np.repeat(counts.ravel(), sums.shape[2]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(sums.ravel()[used]), pa.array(np.repeat(counts.ravel(), sums.shape[2])[used])],
            ["place", "total", "n"])

    return add


def learn_codebooks(vectors: DataFrame, id_col: str, vector_col: str, parts: int = PARTS, entries: int = ENTRIES,
                    rounds: int = ROUNDS, scale: int = SCALE) -> np.ndarray:
    """Codebooks as an array of parts x entries x components, from all usable ``vectors``.

    Components become floor(scale * x). The first entries are the parts of the vectors with
    the smallest ids; with fewer vectors, codebooks have fewer entries. Each round moves every
    entry to the mean, rounded down, of the parts it is nearest to. Only codebooks and their
    sums reach the driver, whatever the number of vectors.
    """
    spark = vectors.sparkSession
    kept = vectors.where(usable(F.col(vector_col))).select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    width = -(-dimension(kept, "vector") // parts) * parts
    first = kept.orderBy(F.asc_nulls_last("id"), "vector").limit(entries).select("vector").toArrow()["vector"]
    matrix = np.concatenate([np.zeros((0, width), dtype=np.int64),
                             *(scaled_matrix(chunk, width, scale) for chunk in first.chunks)])
    books = np.ascontiguousarray(matrix.reshape(len(matrix), parts, width // parts).transpose(1, 0, 2))
    for _ in range(rounds if books.size else 0):
        sums = kept.select("vector").mapInArrow(
            _part_sums(spark.sparkContext.broadcast(books), scale), "place long, total long, n long")
        moved = sums.groupBy("place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toPandas()
        books = books.copy()
        books.reshape(-1)[moved["place"]] = moved["total"].to_numpy() // moved["n"].to_numpy()
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray, id_col: str, vector_col: str, label_col: str,
                   scale: int = SCALE) -> DataFrame:
    """id, label, code and error of every usable vector: the indexes of the nearest entries, two
    hex digits for each part, and the squared distances to them, added up."""
    shared = vectors.sparkSession.sparkContext.broadcast(books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            matrix = scaled_matrix(batch["vector"], shared.value.shape[0] * shared.value.shape[2], scale)
            codes, errors = np.zeros((len(matrix), len(shared.value)), dtype=np.uint8), np.zeros(len(matrix), dtype=np.int64)
            for part, columns in enumerate(np.split(matrix, len(shared.value), axis=1)):
                distinct, places = np.unique(columns, axis=0, return_inverse=True)
                entry, error = nearest_entries(distinct, shared.value[part])
                codes[:, part] = entry[places]
                errors += error[places]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["label"], pa.array([row.tobytes().hex() for row in codes]), pa.array(errors)],
                ["id", "label", "code", "error"])

    kept = vectors.where(usable(F.col(vector_col))).select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    types = [kept.schema[name].dataType.simpleString() for name in ("id", "label")]
    return kept.mapInArrow(encode, f"id {types[0]}, label {types[1]}, code string, error long")


def codebook_digest(books: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def compress(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """A row for each usable vector: vec_id, code, error, label_error (the errors of all vectors
    of the same label) and codebooks_sha256, a digest of the codebooks.

    Vectors that are null or hold null or infinite components are left out. Shorter vectors
    count as if they ended in zeros. Repeated rows are each coded; rows without an id come last
    when the first entries are chosen; null labels are one label. Other columns are not read.
    """
    books = learn_codebooks(vectors, id_col, vector_col)
    coded = save_table(encode_vectors(vectors, books, id_col, vector_col, label_col), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(broadcast_if_small(by_label), F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256"))


def compressed_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Codes of all embeddings and what they lose."""
    return compress(read_table(spark, root, "embeddings"))
