"""Column operators: key normalisation, name prefixes, join suffixes, text filters."""

from pyspark.sql import functions as F

from cohortlake.operators.columns import (
    exclude_terms,
    first_numeric,
    namespace_columns,
    normalize_keys,
    resolve_suffixed,
    sanitize_suffixes,
    select_features,
    select_subjects,
)
from cohortlake.operators.merge import key_spine, merge_suffixed, union_parts
from tests.conftest import rows, sort_rows


def test_normalize_keys(spark):
    df = spark.createDataFrame([("SUBJ-SUBJ-1", "BL", 0.1), ("2", "V01", None)], "patno string, clinical_event string, missing_freq double")
    out = normalize_keys(df)
    assert out.columns == ["patno", "event_id", "missingfreq"]
    assert rows(out, "patno") == sort_rows([("2",), ("SUBJ-1",)])


def test_namespace_all_or_colliding(spark):
    df = spark.createDataFrame([("1", 1, 2)], "patno string, a bigint, b bigint")
    assert namespace_columns(df, "src", ["patno"]).columns == ["patno", "src_a", "src_b"]
    assert namespace_columns(df, "src", ["patno"], collide_with=["b"]).columns == ["patno", "a", "src_b"]


def test_sanitize_suffixes_avoids_existing_names(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "a_x bigint, a_col bigint, a_y bigint, b_y bigint")
    assert sanitize_suffixes(df).columns == ["a_col1", "a_col", "a_col2", "b_col"]


def test_resolve_suffixed(spark):
    df = spark.createDataFrame(
        [("1", "5", "5.0", "q", None), ("2", "", "7", "r", "z"), ("3", "1", "2", None, None)],
        "k string, v_x string, v_y string, v string, w_y string",
    )
    out = resolve_suffixed(df)
    assert out.columns == ["k", "v", "w"]
    assert rows(out) == sort_rows([("1", "5", None), ("2", "7", "z"), ("3", "1|2", None)])


def test_text_filters(spark):
    df = spark.createDataFrame([("1", "Cogentin 1mg"), ("2", "Sinemet"), ("3", None)], "patno string, ledtrt string")
    assert rows(exclude_terms(df, "ledtrt", ["cogentin"]), "patno") == [("1",), ("2",), ("3",)][1:]
    subj = select_subjects(df, "patno", F.lower("ledtrt").contains("sine"))
    assert rows(subj) == sort_rows([("2", 1)])


def test_first_numeric(spark):
    df = spark.createDataFrame([("1", "10|9", "x"), ("2", None, None), ("3", " 2.5 ", "3|4")], "k string, a string, b string")
    assert rows(first_numeric(df, ["k"], ["a", "b"])) == sort_rows([("1", 10.0, None), ("3", 2.5, 3.0)])


def test_select_features_falls_back_to_all(spark):
    df = spark.createDataFrame([("BIO_a",), ("BIO_b",), ("X_c",)], "feature string")
    assert rows(select_features(df, prefix="BIO_")) == sort_rows([("BIO_a",), ("BIO_b",)])
    assert rows(select_features(df, prefix="NONE_")) == sort_rows([("BIO_a",), ("BIO_b",), ("X_c",)])


def test_union_spine_and_suffixed_chain(spark):
    a = spark.createDataFrame([("1", "BL", 1)], "patno string, event_id string, v bigint")
    b = spark.createDataFrame([("1", "BL", 2, "x"), ("2", None, 3, "y")], "patno string, event_id string, v bigint, w string")
    assert union_parts([a, b]).columns == ["patno", "event_id", "v", "w"]
    assert rows(key_spine([a, b], ["patno", "event_id"])) == sort_rows([("1", "BL"), ("2", None)])
    chain = merge_suffixed([a, b], ["patno", "event_id"])
    assert chain.columns == ["patno", "event_id", "v_0", "v_1", "w"]
    assert rows(chain) == sort_rows([("1", "BL", 1, 2, "x"), ("2", None, None, 3, "y")])


def test_expected_suffix_cells(spark):
    df = spark.createDataFrame([(1, 2, 3)], "TEST_x bigint, TEST_y bigint, TEST2_y bigint")
    assert sanitize_suffixes(df).columns == ["TEST_col", "TEST_col1", "TEST2_col"]
    months = spark.createDataFrame([("1", "01/2015", "01/2025")], "PATNO string, INFODT_x string, INFODT_y string")
    assert rows(resolve_suffixed(months)) == [("1", "01/2015|01/2025")]
