"""A blocked Bloom filter over 64-bit keys: built by Spark, probed with numpy.

Every key sets one bit in each of the eight words of a single 512-bit block, so
a probe touches one cache line. The filter's size has a fixed upper bound. More
keys than it was sized for only let more false positives through, so callers
follow it with an exact join.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORDS = 8
BITS_PER_KEY = 16
MAX_BYTES = 32 * 1024 * 1024


def build_filter(keys: DataFrame, key: str, max_bytes: int = MAX_BYTES) -> np.ndarray:
    """The filter of the long column ``key`` as an array of blocks x 8 words.

    Spark merges the bits of each block before they reach the driver, which
    receives at most ``max_bytes``. Null keys are left out.
    """
    keys = keys.select(F.col(key).alias("key")).where("key IS NOT NULL")
    wanted = max(1, keys.count() * BITS_PER_KEY // (64 * WORDS))
    blocks = 1 << min(wanted.bit_length(), (max_bytes // (8 * WORDS)).bit_length() - 1)
    bits = [
        F.expr(f"bit_or(shiftleft(1L, cast(shiftright(mixed, {6 * word}) & 63 AS INT)))").alias(f"word{word}")
        for word in range(WORDS)
    ]
    merged = (
        keys.select(F.expr(f"key & {blocks - 1}L").alias("block"), F.xxhash64("key").alias("mixed"))
        .groupBy("block").agg(*bits).toPandas()
    )
    table = np.zeros((blocks, WORDS), dtype=np.int64)
    table[merged["block"].to_numpy(dtype=np.int64)] = merged.iloc[:, 1:].to_numpy(dtype=np.int64)
    return table


def probe(table: np.ndarray, keys: np.ndarray, mixed: np.ndarray) -> np.ndarray:
    """Which keys may be in the filter; ``mixed`` is ``xxhash64`` of each key."""
    blocks = table[keys & (len(table) - 1)]
    shifts = np.arange(WORDS, dtype=np.int64) * 6
    wanted = (mixed[:, None] >> shifts) & 63
    return (((blocks >> wanted) & 1) == 1).all(axis=1)


def may_contain(spark: SparkSession, table: np.ndarray, key: Column) -> Column:
    """Boolean column: whether the long ``key`` may be in the filter (null: no)."""
    shared = spark.sparkContext.broadcast(table)

    @F.pandas_udf("boolean")
    def test(keys: pd.Series, mixed: pd.Series) -> pd.Series:
        return pd.Series(probe(shared.value, keys.to_numpy(), mixed.to_numpy()))

    # Nulls never reach pandas, which would turn the keys into inexact floats.
    known = F.coalesce(key, F.lit(0).cast("long"))
    return key.isNotNull() & test(known, F.xxhash64(known))
