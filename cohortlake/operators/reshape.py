"""Reshaping long laboratory results and subject-level flags.

Feature matrices stay long - one row per (key, feature) - through every
shuffle; a wide matrix is only produced by ``expand_wide`` as a final
projection. "First row" always means the smallest value of an explicit order
column, computed with ``min`` over a struct: an ordinary aggregate with
map-side partial aggregation, so a subject with millions of replicate rows is
reduced on every executor before anything moves.

Per-group counts are computed with an aggregate and joined back rather than
with an unbounded window, so no group of rows is ever buffered in one task;
adaptive execution splits the join partition of a hot key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def _join_back(df: DataFrame, stats: DataFrame, keys) -> DataFrame:
    """Left join of per-key statistics onto every row; null keys match null keys."""
    keys = list(keys)
    renamed = stats.withColumnsRenamed({k: f"__k_{k}" for k in keys})
    cond = reduce(lambda a, b: a & b, [_q(k).eqNullSafe(F.col(f"`__k_{k}`")) for k in keys])
    joined = df.join(renamed, cond, "left")
    return joined.drop(*[f"__k_{k}" for k in keys])


def harmonize_case(df: DataFrame, name: str, group=()) -> DataFrame:
    """Upper-case ``name`` where, within its ``group``, the same upper-case name is
    spelled in two or more ways; other names (and nulls) stay as they are.

    The names spelled several ways are found by one aggregation and collected
    (they are bounded by the number of distinct names, not rows); they come
    back as a small local table that is broadcast, so the plan that uses the
    result never recomputes that aggregation.
    """
    group = list(group)
    spellings = (
        df.where(_q(name).isNotNull())
        .groupBy(*[_q(g) for g in group], F.upper(_q(name)).alias("__upper"))
        .agg(F.count_distinct(_q(name)).alias("__spellings"))
        .where(F.col("__spellings") > 1)
        .select(*[_q(g) for g in group], "__upper")
    )
    mixed = spellings.collect()
    if not mixed:
        return df
    schema = StructType([*[StructField(g, df.schema[g].dataType) for g in group], StructField("__upper", StringType())])
    known = df.sparkSession.createDataFrame([tuple(r) for r in mixed], schema).withColumn("__mixed", F.lit(True))
    tagged = df.withColumn("__upper", F.upper(_q(name)))
    joined = _join_back(tagged, F.broadcast(known), group + ["__upper"])
    return joined.withColumn(name, F.when(F.col("__mixed"), F.col("__upper")).otherwise(_q(name))).drop(
        "__upper", "__mixed"
    )


def qualify_by_unit(df: DataFrame, keys, name: str, unit: str, missing_unit: str = "nan") -> DataFrame:
    """Where a name occurs in more than one row of a key, append ``_<unit>`` to it
    on each of those rows (``missing_unit`` for a null unit, or when the table
    has no unit column); null names stay null."""
    keys = list(keys)
    counts = (
        df.where(_q(name).isNotNull())
        .groupBy(*[_q(k) for k in keys], _q(name))
        .agg(F.count(F.lit(1)).alias("__n"))
        .where(F.col("__n") > 1)
    )
    joined = _join_back(df, counts, keys + [name])
    unit_text = _q(unit).cast("string") if unit in df.columns else F.lit(None).cast("string")
    suffixed = F.concat(_q(name), F.lit("_"), F.coalesce(unit_text, F.lit(missing_unit)))
    return joined.withColumn(name, F.when(F.col("__n").isNotNull(), suffixed).otherwise(_q(name))).drop("__n")


def keep_first(df: DataFrame, keys, order, values) -> DataFrame:
    """One row per key: the values of the row that is first by ``order`` (even if
    those values are null or odd). Null key values form their own group."""
    keys, order, values = list(keys), list(order), list(values)
    picked = F.min(F.struct(*[_q(o).alias(f"__o{i}") for i, o in enumerate(order)], *[_q(v) for v in values]))
    out = df.groupBy(*[_q(k) for k in keys]).agg(picked.alias("__first"))
    return out.select(*[_q(k) for k in keys], *[F.col("__first")[v].alias(v) for v in values])


def first_non_null(value: str, order) -> Column:
    """Aggregate: the value of ``value`` on the first row (by ``order``) where it is not null.

    With a single numeric order column this is ``min_by``, whose buffer is two
    fixed-width fields for numeric values, so Spark runs it as a hash
    aggregate; otherwise the minimum of an (order, value) struct, a sort
    aggregate.
    """
    v = _q(value)
    order = list(order)
    if len(order) == 1:
        return F.min_by(v, F.when(v.isNotNull(), _q(order[0])))
    s = F.struct(*[_q(o).alias(f"__o{i}") for i, o in enumerate(order)], v.alias("__v"))
    return F.min(F.when(v.isNotNull(), s))["__v"]


def pivot_metrics(df: DataFrame, keys, feature: Column, metrics, order, value_type: str = "double",
                  stack: bool = True) -> DataFrame:
    """Long per-feature metric values: for each key, feature and metric, the first
    non-null value in ``order`` (so metrics of one feature may come from
    different rows); a feature whose values are all null keeps a null row.

    One aggregation per (key, feature) computes all metrics at once; the metrics are
    stacked afterwards. Rows are dealt out by key and feature before it: few of them
    share both, so aggregating where they are read would sort whole input splits in
    memory and send the order column once for each metric.
    Output: keys, ``feature`` (``<feature>_<METRIC>``), ``value`` of
    ``value_type`` (text that is not a number becomes null for "double"). Without
    ``stack``: keys, ``feature`` and a column for each metric.
    """
    keys, metrics = list(keys), list(metrics)
    dealt = df.select(*[_q(c) for c in dict.fromkeys([*keys, *order, *metrics])], feature.alias("__feature")).repartition(
        *[_q(k) for k in keys], "__feature")
    grouped = dealt.groupBy(*[_q(k) for k in keys], "__feature").agg(
        *[first_non_null(m, order).try_cast(value_type).alias(m) for m in metrics]
    )
    if not stack:
        return grouped.withColumnRenamed("__feature", "feature")
    stacked = F.explode(
        F.array(*[F.struct(F.lit(m.upper()).alias("metric"), _q(m).alias("value")) for m in metrics])
    )
    out = grouped.select(*[_q(k) for k in keys], "__feature", stacked.alias("__m"))
    return out.select(
        *[_q(k) for k in keys],
        F.concat(F.col("__feature"), F.lit("_"), F.col("__m.metric")).alias("feature"),
        F.col("__m.value").alias("value"),
    )


def expand_wide(long: DataFrame, keys, feature: str = "feature", value: str = "value", features=None) -> DataFrame:
    """Long (key, feature, value) rows, unique per key and feature, to one row per
    key with one column per feature name (sorted), null where absent.

    The feature names are the only thing collected. Each key's entries are
    gathered into a map (bounded by the number of features, not by rows), the
    map is written as a JSON object and parsed into a struct with one field
    per feature: the parser places each entry by a hashed field lookup, so a
    row costs time linear in its entries however many features there are.
    """
    keys = list(keys)
    if features is None:
        features = [r[0] for r in long.select(_q(feature)).distinct().where(_q(feature).isNotNull()).collect()]
        features = sorted(features)
    schema = StructType([StructField(f, long.schema[value].dataType) for f in features])
    maps = long.where(_q(feature).isNotNull()).groupBy(*[_q(k) for k in keys]).agg(
        F.map_from_entries(F.collect_list(F.struct(_q(feature), _q(value)))).alias("__m")
    )
    parsed = maps.select(*[_q(k) for k in keys], F.from_json(F.to_json("__m"), schema).alias("__w"))
    # Names that differ only in case are one name to Spark: later ones get a number.
    names, seen = [], {k.lower() for k in keys}
    for f in features:
        name, n = f, 1
        while name.lower() in seen:
            n += 1
            name = f"{f}_{n}"
        seen.add(name.lower())
        names.append(name)
    return parsed.select(*[_q(k) for k in keys], "__w.*").toDF(*keys, *names)


def presence_matrix(df: DataFrame, subject: str, category: Column, categories=None) -> DataFrame:
    """For every subject of the table and every category: 1 if the subject has a
    row of that category, else 0. Null categories never count.

    Subjects are reduced to their category sets in one aggregation; the
    (subject, category) grid is then generated per subject from the list of
    distinct category names, without any join.
    """
    tagged = df.select(_q(subject), category.alias("__cat"))
    if categories is None:
        categories = sorted(r[0] for r in tagged.where(F.col("__cat").isNotNull()).select("__cat").distinct().collect())
    sets = tagged.groupBy(_q(subject)).agg(F.collect_set("__cat").alias("__set"))
    grid = sets.select(_q(subject), "__set", F.explode(F.array(*[F.lit(c) for c in categories])).alias("category"))
    return grid.select(
        _q(subject), "category", F.array_contains("__set", F.col("category")).cast("bigint").alias("present")
    )


def max_matrix(df: DataFrame, subject: str, columns, default: int = 0) -> DataFrame:
    """Highest non-null value per subject and column, ``default`` when all are null.
    Output long: subject, feature, max_value."""
    columns = list(columns)
    agg = df.groupBy(_q(subject)).agg(*[F.max(_q(c)).alias(c) for c in columns])
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("feature"), F.coalesce(_q(c), F.lit(default)).alias("max_value")) for c in columns])
    )
    return agg.select(_q(subject), stacked.alias("__s")).select(_q(subject), "__s.feature", "__s.max_value")


def melt(df: DataFrame, ids, columns, name: str = "feature", value: str = "value") -> DataFrame:
    """Wide columns to long (ids, name, value) rows; nulls are kept."""
    return df.unpivot(list(ids), list(columns), name, value)


def melt_counts(df: DataFrame, columns, name: str = "feature", value: str = "value") -> DataFrame:
    """Number of rows per (column, value) after melting; null is its own value."""
    return melt(df, [], columns, name, value).groupBy(name, value).agg(F.count(F.lit(1)).alias("n"))


def crosstab(df: DataFrame, row: str, col: str) -> DataFrame:
    """Rows per (row, col) combination that occurs; nulls are values."""
    return df.groupBy(_q(row), _q(col)).agg(F.count(F.lit(1)).alias("n"))
