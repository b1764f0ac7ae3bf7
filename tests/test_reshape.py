"""Name harmonisation, unit qualification, first rows, metric pivots and wide
expansion with awkward feature names."""

from pyspark.sql import functions as F

from cohortlake.operators.reshape import (
    crosstab,
    expand_wide,
    harmonize_case,
    keep_first,
    max_matrix,
    melt_counts,
    pivot_metrics,
    presence_matrix,
    qualify_by_unit,
)
from tests.conftest import rows, sort_rows


def test_harmonize_case_only_when_spelled_twice(spark):
    df = spark.createDataFrame(
        [("s", "abeta"), ("s", "ABeta"), ("s", "tau"), ("t", "tau"), ("t", "Tau"), ("s", None)], "src string, name string"
    )
    out = rows(harmonize_case(df, "name", ["src"]))
    assert out == sort_rows([("s", "ABETA"), ("s", "ABETA"), ("s", None), ("s", "tau"), ("t", "TAU"), ("t", "TAU")])


def test_qualify_by_unit(spark):
    df = spark.createDataFrame(
        [("1", "BL", "HGB", "g/dL"), ("1", "BL", "HGB", None), ("1", "V01", "HGB", "g/dL"), ("1", "BL", None, "x")],
        "patno string, event_id string, name string, units string",
    )
    out = rows(qualify_by_unit(df, ["patno", "event_id"], "name", "units"), "event_id", "name")
    assert out == sort_rows([("BL", None), ("BL", "HGB_g/dL"), ("BL", "HGB_nan"), ("V01", "HGB")])


def test_keep_first_even_if_value_is_null(spark):
    df = spark.createDataFrame(
        [("1", "A", 2, "late"), ("1", "A", 1, None), ("1", "B", 5, "only"), (None, "A", 0, "nullkey")],
        "patno string, name string, pos bigint, value string",
    )
    out = rows(keep_first(df.repartition(4), ["patno", "name"], ["pos"], ["value"]))
    assert out == sort_rows([(None, "A", "nullkey"), ("1", "A", None), ("1", "B", "only")])


def test_pivot_metrics_takes_first_non_null_per_metric(spark):
    df = spark.createDataFrame(
        [("1", "P1", 0, None, 1.0), ("1", "P1", 1, 0.5, 2.0), ("1", "P2", 0, None, None)],
        "patno string, prot string, pos bigint, lod double, npx double",
    )
    out = rows(pivot_metrics(df, ["patno"], F.col("prot"), ["lod", "npx"], ["pos"]))
    assert out == sort_rows([("1", "P1_LOD", 0.5), ("1", "P1_NPX", 1.0), ("1", "P2_LOD", None), ("1", "P2_NPX", None)])


def test_expand_wide_with_awkward_names(spark):
    names = ["a.b", "c d", "e/f[1]", "151_10000-28_3", "A"]
    long = spark.createDataFrame(
        [("1", n, str(i)) for i, n in enumerate(names)] + [("2", "A", "z")], "patno string, feature string, value string"
    )
    out = expand_wide(long, ["patno"])
    assert out.columns == ["patno"] + sorted(names)
    got = {r["patno"]: r.asDict() for r in out.collect()}
    assert got["1"]["e/f[1]"] == "2" and got["2"]["A"] == "z" and got["2"]["a.b"] is None


def test_wide_expansion_of_many_features(spark):
    n = 1000
    long = spark.range(20).crossJoin(spark.range(n).withColumnRenamed("id", "f")).select(
        F.col("id").cast("string").alias("k"), F.concat(F.lit("feat."), F.col("f")).alias("feature"),
        (F.col("id") * F.col("f")).alias("value"),
    )
    out = expand_wide(long, ["k"])
    assert len(out.columns) == n + 1
    r = out.where("k = '3'").collect()[0]
    assert r["feat.999"] == 2997


def test_presence_matrix_dense_and_exact(spark):
    df = spark.createDataFrame([("1", "a"), ("1", "a"), ("2", "b"), ("3", None)], "patno string, cat string")
    out = rows(presence_matrix(df, "patno", F.col("cat")))
    assert out == sort_rows([("1", "a", 1), ("1", "b", 0), ("2", "a", 0), ("2", "b", 1), ("3", "a", 0), ("3", "b", 0)])


def test_max_matrix_defaults_to_zero(spark):
    df = spark.createDataFrame([("1", 1, None), ("1", 2, None), ("2", None, 1)], "patno string, x bigint, y bigint")
    assert rows(max_matrix(df, "patno", ["x", "y"])) == sort_rows([("1", "x", 2), ("1", "y", 0), ("2", "x", 0), ("2", "y", 1)])


def test_melt_counts_and_crosstab(spark):
    df = spark.createDataFrame([(1, 0, "a"), (1, None, "a"), (0, 0, "b")], "x bigint, y bigint, g string")
    assert rows(melt_counts(df, ["x", "y"])) == sort_rows([("x", 0, 1), ("x", 1, 2), ("y", 0, 2), ("y", None, 1)])
    assert rows(crosstab(df, "g", "x")) == sort_rows([("a", 1, 2), ("b", 0, 1)])


def test_qualify_without_a_unit_column(spark):
    df = spark.createDataFrame([("1", "BL", "HGB"), ("1", "BL", "HGB")], "patno string, event_id string, name string")
    assert rows(qualify_by_unit(df, ["patno", "event_id"], "name", "units"), "name") == [("HGB_nan",), ("HGB_nan",)]


def test_panel_rows_are_dealt_out_before_they_are_sorted(spark):
    """Below the shuffle, where input splits are read, nothing is gathered in memory."""
    df = spark.createDataFrame([("1", "p", 1, 2.0)], "patno string, prot string, pos long, npx double").withColumn("pos", F.struct("pos"))
    plan = pivot_metrics(df, ["patno"], F.col("prot"), ["npx"], ["pos"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan.split("Exchange")[1]
