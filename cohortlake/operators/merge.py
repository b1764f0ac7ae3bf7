"""Stacking and joining tables.

Joins on (subject, visit) treat a null visit as a value that matches another
null visit. Spark plans such null-safe equalities as ordinary equi-join keys,
so these are shuffle (or, below the adaptive threshold, broadcast) hash or
sort-merge joins, never nested loops.

No join here carries a broadcast hint: tables that grow with the study are
left to adaptive query execution, which switches a join to broadcast only
after measuring the smaller side at run time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .columns import strip_prefix


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def union_parts(dfs: list[DataFrame], tag: str | None = None, tags=None) -> DataFrame:
    """Stack tables by column name; a column a table lacks is null there.

    Columns come in order of first appearance. With ``tag``, a first column of
    that name records ``tags[i]`` for rows of table ``i``.
    """
    if tag is not None:
        dfs = [d.select(F.lit(t).alias(tag), "*") for d, t in zip(dfs, tags)]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def key_spine(dfs: list[DataFrame], keys) -> DataFrame:
    """Distinct keys over every table that has all key columns."""
    keys = list(keys)
    parts = [d.select(*[_q(k).cast("string").alias(k) for k in keys]) for d in dfs if all(k in d.columns for k in keys)]
    return reduce(DataFrame.union, parts).distinct()


def full_join(left: DataFrame, right: DataFrame, keys, how: str = "full") -> DataFrame:
    """Join on ``keys`` with null matching null; the result has one copy of each key.

    For an outer join a key is taken from the left row when there is one, else
    from the right, so a null visit of a left-only row is never confused with
    a right-only row's visit.
    """
    keys = list(keys)
    lk = {k: f"__l_{k}" for k in keys}
    rk = {k: f"__r_{k}" for k in keys}
    l2 = left.withColumnsRenamed(lk).withColumn("__l_here", F.lit(True))
    r2 = right.withColumnsRenamed(rk)
    cond = reduce(lambda a, b: a & b, [F.col(lk[k]).eqNullSafe(F.col(rk[k])) for k in keys])
    joined = l2.join(r2, cond, how)
    here = F.col("__l_here").isNotNull()
    key_cols = [F.when(here, F.col(lk[k])).otherwise(F.col(rk[k])).alias(k) for k in keys]
    rest = [c for c in joined.columns if c not in set(lk.values()) | set(rk.values()) | {"__l_here"}]
    return joined.select(*key_cols, *[_q(c) for c in rest])


def suffix_collisions(left: DataFrame, right: DataFrame, keys, suffixes=("_x", "_y")) -> tuple[DataFrame, DataFrame]:
    """Rename the non-key columns both tables share with the given suffixes."""
    shared = [c for c in left.columns if c in set(right.columns) and c not in set(keys)]
    l2 = left.withColumnsRenamed({c: c + suffixes[0] for c in shared})
    r2 = right.withColumnsRenamed({c: c + suffixes[1] for c in shared})
    return l2, r2


def join_suffixed(left: DataFrame, right: DataFrame, keys, how: str = "full", suffixes=("_x", "_y")) -> DataFrame:
    """Outer join where shared non-key columns keep both copies as ``X_x``, ``X_y``."""
    l2, r2 = suffix_collisions(left, right, keys, suffixes)
    return full_join(l2, r2, keys, how)


def merge_suffixed(tables: list[DataFrame], keys) -> DataFrame:
    """Full outer join chain in table order; a non-key column name present in more
    than one table is renamed ``name_i`` in table ``i`` (counting from 0).
    Duplicate keys multiply, as in any join."""
    keys = list(keys)
    counts: dict[str, int] = {}
    for t in tables:
        for c in t.columns:
            if c not in keys:
                counts[c] = counts.get(c, 0) + 1
    renamed = [
        t.withColumnsRenamed({c: f"{c}_{i}" for c in t.columns if c not in keys and counts[c] > 1})
        for i, t in enumerate(tables)
    ]
    return reduce(lambda a, b: full_join(a, b, keys, "full"), renamed)


def attach(df: DataFrame, other: DataFrame, on, how: str = "left") -> DataFrame:
    """Add the columns of ``other`` (unique per ``on``) to every row of ``df``;
    unmatched rows get null."""
    return df.join(other, on=list(on), how=how)


def intersect_on(left: DataFrame, right: DataFrame, keys) -> DataFrame:
    """Rows of both tables that share a key (null keys never match), with both
    sets of columns; duplicate keys multiply."""
    return left.join(right, on=list(keys), how="inner")


def subject_key(c, strip: str = "SUBJ-") -> Column:
    """Canonical subject text."""
    return strip_prefix(c, strip)


# Largest table given a broadcast hint after its size is checked.
BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df``
    unchanged (an ordinary shuffle join). The check reads at most
    ``max_rows + 1`` rows, so it is cheap for the code tables it is meant for."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def spread_null_key(key: Column, row_columns) -> Column:
    """A join key whose null values are replaced by distinct never-matching text.

    Rows that cannot match (null key) would otherwise all hash to one shuffle
    partition; giving each a text derived from its own values spreads them
    evenly. Real keys never start with the NUL character used here.
    """
    salt = F.concat(F.lit("\u0000"), F.xxhash64(*row_columns).cast("string"))
    return F.coalesce(key, salt)
