"""Cohort questions answered on cleaned tables: frequencies, prevalence,
distributions, trends and summaries.

Everything is an aggregation with map-side partial aggregation, so the
shuffle carries one partial row per group and executor. Distinct counts are
exact. Nothing is collected except single summary rows (histogram bounds)
and per-partition row counts (global numbering).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import visit_rank
from ..functions.dates import DAYS_PER_MONTH
from ..functions.text import col_of
from ..session import ensure_checkpoint_dir


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def number_rows(df: DataFrame, order, name: str = "seq") -> DataFrame:
    """Number all rows from 1 in ``order`` (which must be a total order), without
    moving the rows to a single task.

    The rows are range-partitioned and sorted, then checkpointed so their
    partitioning is fixed; each row's number is its partition's offset (from
    one small count per partition) plus its position inside the partition.
    """
    ensure_checkpoint_dir(df.sparkSession)
    stable = df.orderBy(*order).checkpoint(eager=True)
    with_pos = stable.select(
        "*", F.spark_partition_id().alias("__pid"), F.monotonically_increasing_id().alias("__id")
    )
    counts = sorted((r[0], r[1]) for r in with_pos.groupBy("__pid").count().collect())
    offsets, total = {}, 0
    for pid, n in counts:
        offsets[pid] = total
        total += n
    offset_map = F.create_map(*[x for pid, off in offsets.items() for x in (F.lit(pid), F.lit(off))]) if offsets else None
    if offset_map is None:
        return with_pos.select(F.lit(None).cast("bigint").alias(name), *[c for c in df.columns])
    position = F.col("__id") - F.shiftleft(F.col("__pid").cast("bigint"), 33)
    seq = (F.element_at(offset_map, F.col("__pid")) + position + 1).cast("bigint")
    return with_pos.select(seq.alias(name), *[_q(c) for c in df.columns])


def top_values(df: DataFrame, column: str, k: int | None = None) -> DataFrame:
    """Rows per non-null value, most frequent first (ties by value), with its rank;
    only the first ``k`` when given (a distributed top-k)."""
    counts = df.where(_q(column).isNotNull()).groupBy(_q(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    order = [F.col("n").desc(), F.col("value").asc()]
    if k is not None:
        top = counts.orderBy(*order).limit(k)
        return top.select("value", "n", F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"))
    ranked = number_rows(counts, order, "rank")
    return ranked.select("value", "n", "rank")


def subject_count(df: DataFrame, subject: str, predicate: Column) -> DataFrame:
    """Number of distinct subjects with a row matching ``predicate``."""
    return df.agg(F.count_distinct(F.when(F.coalesce(predicate, F.lit(False)), _q(subject))).alias("n_subjects"))


def single_label_subjects(df: DataFrame, subject: str, label: str) -> DataFrame:
    """Number of subjects whose non-null ``label`` takes exactly one value."""
    per = df.where(_q(label).isNotNull()).groupBy(_q(subject)).agg(F.count_distinct(_q(label)).alias("k"))
    return per.agg(F.count_if(F.col("k") == 1).cast("bigint").alias("n_subjects"))


def trend_by_exposure(df: DataFrame, exposed: DataFrame, subject: str, time: str, value: str) -> DataFrame:
    """n, mean and sample deviation of ``value`` per (time, exposed), where
    ``exposed`` lists subjects (distinct) that are exposed."""
    flags = exposed.select(_q(subject)).distinct().withColumn("__exp", F.lit(True))
    joined = df.join(flags, subject, "left").withColumn("exposed", F.coalesce(F.col("__exp"), F.lit(False)))
    return joined.groupBy(_q(time), "exposed").agg(
        F.count(_q(value)).alias("n"), F.avg(_q(value)).alias("mean"), F.stddev_samp(_q(value)).alias("sd")
    )


def row_score(columns) -> Column:
    """Sum of the columns with null counted as 0."""
    total = F.lit(0)
    for c in columns:
        total = total + F.coalesce(_q(c), F.lit(0))
    return total


def prevalence_of_subjects(matching: DataFrame, population: DataFrame, subject: str) -> DataFrame:
    """Distinct matching subjects over distinct subjects of the population, in one
    aggregation over the stacked subject lists (no join)."""
    stacked = matching.select(_q(subject).alias("s"), F.lit(True).alias("m")).unionByName(
        population.select(_q(subject).alias("s"), F.lit(False).alias("m"))
    )
    out = stacked.agg(
        F.count_distinct(F.when(F.col("m"), F.col("s"))).alias("n_match"),
        F.count_distinct(F.when(~F.col("m"), F.col("s"))).alias("n_all"),
    )
    return out.withColumn("share", F.try_divide(F.col("n_match").cast("double"), F.col("n_all").cast("double")))


def feature_prevalence(df: DataFrame, columns) -> DataFrame:
    """Per column: rows and share of rows with a value above 0 (null counts as 0)."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    aggs += [F.avg(F.when(_q(c) > 0, 1.0).otherwise(0.0)).alias(c) for c in columns]
    one = df.agg(*aggs)
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), _q(c).alias("share")) for c in columns]))
    return one.select("n_rows", stacked.alias("__s")).select("__s.feature", "n_rows", "__s.share")


def share_within(df: DataFrame, group: str, label: str) -> DataFrame:
    """Rows per (group, label) and their percentage of the group's rows.

    The window runs over the aggregated counts (groups x labels), not rows.
    """
    counts = df.groupBy(_q(group), _q(label)).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy(_q(group)))
    return counts.withColumn("pct", F.col("n") * 100.0 / total)


def order_visits(df: DataFrame, subject: str = "patno", visit: str = "event_id", tie: str = "rec_id", order=None) -> DataFrame:
    """Rows numbered by subject, then visit rank in ``order`` (unlisted last), then ``tie``."""
    ranked = df.withColumn("rank", visit_rank(visit, order))
    return number_rows(ranked, [_q(subject).asc(), F.col("rank").asc_nulls_last(), _q(tie).asc()], "seq")


def describe_by(df: DataFrame, value: str, by=()) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles (linear interpolation)
    and max of the non-null values, per group."""
    v = _q(value).cast("double")
    d = df.where(v.isNotNull())
    return d.groupBy(*[_q(b) for b in by]).agg(
        F.count(v).alias("n"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("sd"),
        F.min(v).alias("min"),
        F.percentile(v, 0.25).alias("q1"),
        F.percentile(v, 0.5).alias("median"),
        F.percentile(v, 0.75).alias("q3"),
        F.max(v).alias("max"),
    )


def histogram(df: DataFrame, value: str, bins: int = 20) -> DataFrame:
    """Equal-width bins from the minimum to the maximum (last bin closed); empty
    bins are listed with n 0. Null and NaN are ignored.

    The bounds come from one single-row aggregate; the bins are then counted
    with a partial aggregate and completed against the generated bin list.
    """
    v = _q(value).cast("double")
    clean = df.select(v.alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    lo, hi = clean.agg(F.min("v"), F.max("v")).first()
    spark = df.sparkSession
    all_bins = spark.range(1, bins + 1).select(F.col("id").alias("bin"))
    if lo is None:
        counts = clean.select(F.lit(None).cast("bigint").alias("bin"), F.lit(0).cast("bigint").alias("n")).limit(0)
        lo = hi = None
        width = None
    else:
        width = (hi - lo) / bins
        if width == 0:
            b = F.lit(1).cast("bigint")
        else:
            # Division may land a value next to its bin; the bounds as returned decide.
            near = F.floor((F.col("v") - F.lit(lo)) / F.lit(width)).cast("bigint")
            edge = lambda steps: F.lit(lo) + steps * F.lit(width)
            b = near + F.when(F.col("v") < edge(near), 0).when(F.col("v") >= edge(near + 1), 2).otherwise(1)
            b = F.greatest(F.least(b.cast("bigint"), F.lit(bins).cast("bigint")), F.lit(1).cast("bigint"))
        counts = clean.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    out = all_bins.join(counts, "bin", "left")
    lo_c = F.lit(lo).cast("double")
    w_c = F.lit(width).cast("double")
    return out.select(
        "bin",
        (lo_c + (F.col("bin") - 1) * w_c).alias("lo"),
        (lo_c + F.col("bin") * w_c).alias("hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def group_means(df: DataFrame, by, value: str, n: str = "n", mean: str = "mean") -> DataFrame:
    return df.groupBy(*[_q(b) for b in by]).agg(F.count(_q(value)).alias(n), F.avg(_q(value)).alias(mean))


def months_between_dates(start, end) -> Column:
    """Days between two dates divided by the average month length."""
    return F.datediff(col_of(end), col_of(start)) / F.lit(DAYS_PER_MONTH)


def body_mass_index(kg, cm) -> Column:
    """Weight over squared height in metres; null when either is null or NaN or height is 0."""
    w, h = col_of(kg).cast("double"), col_of(cm).cast("double")
    ok = w.isNotNull() & h.isNotNull() & ~F.isnan(w) & ~F.isnan(h) & (h != 0)
    return F.when(ok, w / F.pow(h / 100.0, 2))


def subject_attribute(df: DataFrame, subject: str, attribute: str) -> DataFrame:
    """The attribute of each subject when its non-null values agree, else null."""
    return df.groupBy(_q(subject)).agg(
        F.when(F.count_distinct(_q(attribute)) == 1, F.max(_q(attribute))).alias(attribute)
    )


def first_rows(df: DataFrame, subject: str, order, values) -> DataFrame:
    """Each subject's first row by ``order`` (nulls last), as one aggregate."""
    keys = []
    for i, o in enumerate(order):
        keys += [_q(o).isNull().alias(f"__n{i}"), _q(o).alias(f"__o{i}")]
    picked = F.min(F.struct(*keys, *[_q(v) for v in values])).alias("__f")
    return df.groupBy(_q(subject)).agg(picked).select(_q(subject), *[F.col("__f")[v].alias(v) for v in values])


def cohort_summary(first: DataFrame, cohort: str = "cohort", sex: str = "sex", age: str = "enroll_age") -> DataFrame:
    return first.groupBy(_q(cohort)).agg(
        F.count(F.lit(1)).alias("n_subjects"),
        F.count_if(_q(sex) == 0).cast("bigint").alias("n_female"),
        F.count_if(_q(sex) == 1).cast("bigint").alias("n_male"),
        F.avg(F.when(~F.isnan(_q(age)), _q(age))).alias("mean_age"),
    )
