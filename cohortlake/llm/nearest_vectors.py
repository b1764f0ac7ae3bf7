"""Exact search for the vectors with the highest inner products.

Vectors are keyed by their nearest pivot and their distance to it, and stored in that order in
annuli: runs of vectors that lie about equally far from one pivot. What a query scores within
its own annulus tells how near better matches must be. By the triangle inequality their distance
to each pivot then lies in an interval, so the search expands from annulus to annulus and stops
at its ends. Queries and annuli are joined as blocks and scored as matrix products.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table, save_table
from .vectors import dimension, scaled_matrix, usable

NEAREST = 20
SCALE = 64
SAMPLE = 4096  # vectors among which pivots are chosen, whatever the number of vectors
MAX_PIVOTS = 64
ANNULUS_NUMBERS = 1 << 18  # components in one annulus
SLACK = 1e-6  # for the rounding of distances

KEYED = "id long, asked boolean, pivot int, ring int, distance double, vector binary"
ANNULUS = ("annulus long, cell int, near double, far double, longest double, "
           "ids binary, vectors binary, asked binary, n_asked int")
QUERIES = "block long, query_ids binary, query_vectors binary, least binary, cells array<int>"


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` vectors of the sample, each far from those before it."""
    if not len(sample):
        return np.zeros((1, sample.shape[1]))
    chosen, away = [sample[0]], np.full(len(sample), np.inf)
    while len(chosen) < count:
        away = np.minimum(away, ((sample - chosen[-1]) ** 2).sum(axis=1))
        if away.max() <= 0:
            break
        chosen.append(sample[away.argmax()])
    return np.array(chosen, dtype=np.float64)


def distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (vectors**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def best_places(scores: np.ndarray, ids: np.ndarray, least: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of each row's ``count`` highest scores of at least ``least``, smaller
    ids first among equals."""
    if scores.shape[1] > count:
        least = np.maximum(least, np.partition(scores, -count, axis=1)[:, -count])
    row, column = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < count
    return row[kept], column[kept]


def _keys(pivots: np.ndarray, edges: np.ndarray, scale: int):
    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = scaled_matrix(batch["vector"], pivots.shape[1], scale)
            away = distances(matrix, pivots)
            pivot = away.argmin(axis=1)
            away = away[np.arange(len(away)), pivot]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["asked"], pa.array(pivot.astype(np.int32)),
                 pa.array(np.searchsorted(edges, away, side="right").astype(np.int32)), pa.array(away),
                 pa.array([row.tobytes() for row in matrix.astype(np.int32)], pa.binary())],
                ["id", "asked", "pivot", "ring", "distance", "vector"])

    return key


def _annuli(rings: int, size: int):
    """Runs of sorted vectors of one pivot and ring, at most ``size`` in each."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        waiting: list[pa.RecordBatch] = []

        def runs(table: pa.Table, last: bool) -> Iterator[pa.Table]:
            """Complete runs of ``table``; the last may go on in the next batch."""
            cells = table["pivot"].to_numpy() * rings + table["ring"].to_numpy()
            starts = [0, *(np.flatnonzero(np.diff(cells)) + 1), len(cells)]
            cuts = sorted({cut for start, end in zip(starts, starts[1:]) for cut in (*range(start, end, size), end)})
            if not last:
                cuts.pop()
            for start, end in zip(cuts, cuts[1:]):
                yield table.slice(start, end - start)
            waiting[:] = table.slice(cuts[-1]).to_batches()

        def annulus(run: pa.Table) -> tuple:
            vectors = np.frombuffer(b"".join(run["vector"].to_pylist()), dtype=np.int32).reshape(run.num_rows, -1)
            away, asked = run["distance"].to_numpy(), run["asked"].to_numpy().astype(bool)
            return (number, run["pivot"][0].as_py() * rings + run["ring"][0].as_py(), away.min(), away.max(),
                    math.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1).max()), run["id"].to_numpy().tobytes(),
                    vectors.tobytes(), asked.tobytes(), int(asked.sum()))

        names = [field.split()[0] for field in ANNULUS.split(", ")]
        kinds = [pa.int64(), pa.int32(), *[pa.float64()] * 3, *[pa.binary()] * 3, pa.int32()]
        last = False
        while not last:
            batch = next(batches, None)
            last = batch is None
            waiting.extend([] if last else [batch])
            if not sum(each.num_rows for each in waiting):
                continue
            for run in runs(pa.Table.from_batches(waiting), last):
                yield pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in zip(annulus(run), kinds)], names)
                number += 1

    return pack


def _numbers(value: pa.Scalar, kind: type, rows: int = -1) -> np.ndarray:
    numbers = np.frombuffer(value.as_buffer(), dtype=kind)
    return numbers if rows < 0 else numbers.reshape(rows, -1).astype(np.float64)


def _queries(pivots: np.ndarray, edges: np.ndarray, longest: float, count: int):
    """The queries of each annulus, the least score that can be among their best, and the
    cells of the index in which such a score can occur."""
    inner, outer = np.r_[0, edges], np.r_[edges, np.inf]

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, asked = _numbers(batch["ids"][row], np.int64), _numbers(batch["asked"][row], bool)
                vectors = _numbers(batch["vectors"][row], np.int32, len(ids))
                queries = vectors[asked]
                scores = queries @ vectors.T
                scores[ids[asked][:, None] == ids] = -np.inf
                least = (np.partition(scores, -count, axis=1)[:, -count] if len(ids) > count
                         else np.full(len(queries), -np.inf))
                away = distances(queries, pivots)[:, :, None]
                gap = np.maximum(0, np.maximum(inner - away, away - outer) - SLACK)
                reach = ((queries**2).sum(axis=1)[:, None, None] + longest**2 - gap**2) / 2
                cells = np.flatnonzero((reach + SLACK >= least[:, None, None]).any(axis=0).ravel())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([value], kind) for value, kind in (
                        (batch["annulus"][row].as_py(), pa.int64()), (ids[asked].tobytes(), pa.binary()),
                        (queries.astype(np.int32).tobytes(), pa.binary()), (least.tobytes(), pa.binary()),
                        (cells.tolist(), pa.list_(pa.int32())))],
                    ["block", "query_ids", "query_vectors", "least", "cells"])

    return ask


def _scores(pivots: np.ndarray, rings: int, count: int):
    """The best matches of a block of queries in an annulus, less those out of its reach."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                value = {name: batch[name][row] for name in batch.schema.names}
                ids, query_ids = _numbers(value["ids"], np.int64), _numbers(value["query_ids"], np.int64)
                queries, least = _numbers(value["query_vectors"], np.int32, len(query_ids)), _numbers(value["least"], np.float64)
                away = distances(queries, pivots[[value["cell"].as_py() // rings]])[:, 0]
                gap = np.maximum(0, np.maximum(value["near"].as_py() - away, away - value["far"].as_py()) - SLACK)
                reach = ((queries**2).sum(axis=1) + value["longest"].as_py() ** 2 - gap**2) / 2
                near = reach + SLACK >= least
                if not near.any():
                    continue
                queries, query_ids, least = queries[near], query_ids[near], least[near]
                scores = queries @ _numbers(value["vectors"], np.int32, len(ids)).T
                scores[query_ids[:, None] == ids] = -np.inf
                query, place = best_places(scores, ids, least, count)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query_ids[query]), pa.array(ids[place]), pa.array(scores[query, place].astype(np.int64))],
                    ["query_id", "vec_id", "score"])

    return score


def highest_products(vectors: DataFrame, asked: Column, count: int = NEAREST, scale: int = SCALE,
                     id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For each vector for which ``asked`` is true, the ``count`` other vectors with the highest
    inner products: query_id, rank, vec_id and score, smaller ids first among equal scores.

    Components count as floor(scale * x). Vectors that are null or hold null or infinite
    components take no part, nor do rows without an id. Shorter vectors count as if they ended
    in zeros. Rows that share a query's id are not among its matches; other repeated rows each
    have a rank. Fewer than ``count`` other vectors are all returned. Other columns are not read.
    """
    kept = vectors.where(F.col(id_col).isNotNull() & usable(F.col(vector_col))).select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(asked, F.lit(False)).alias("asked"), F.col(vector_col).alias("vector"))
    width = dimension(kept, "vector")
    size = max(1, ANNULUS_NUMBERS // width)
    sides = min(MAX_PIVOTS, math.ceil(math.sqrt(kept.count() / size)) or 1)
    sample = kept.orderBy(F.xxhash64("id"), "id", "vector").limit(SAMPLE).select("vector").toArrow()["vector"]
    sample = np.concatenate([np.zeros((0, width)), *(scaled_matrix(chunk, width, scale) for chunk in sample.chunks)])
    pivots = choose_pivots(sample, sides)
    nearest = distances(sample, pivots).min(axis=1) if len(sample) else np.zeros(1)
    edges = np.quantile(nearest, np.arange(1, sides) / sides)

    keyed = save_table(kept.mapInArrow(_keys(pivots, edges, scale), KEYED), "vector-keys")
    order = ["pivot", "ring", "distance", "id"]
    annuli = save_table(keyed.repartitionByRange(*order).sortWithinPartitions(*order)
                        .mapInArrow(_annuli(sides, size), ANNULUS), "annuli")
    longest = annuli.agg(F.max("longest")).first()[0] or 0.0
    with_queries = annuli.where("n_asked > 0").select("annulus", "ids", "vectors", "asked")
    queries = save_table(with_queries.mapInArrow(_queries(pivots, edges, longest, count), QUERIES), "queries")

    visits = queries.select("block", F.explode("cells").alias("cell")).join(annuli.select("cell", "annulus"), "cell").drop("cell")
    blocks = visits.join(queries.drop("cells"), "block").join(annuli.drop("asked", "n_asked"), "annulus")
    matches = blocks.mapInArrow(_scores(pivots, sides, count), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return matches.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 embeddings most like every twentieth one."""
    return highest_products(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)
