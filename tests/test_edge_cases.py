"""Hand-made cases with expected rows worked out by hand."""

import pytest

from cohortlake.operators.analysis import histogram
from cohortlake.operators.assays import with_file_order
from cohortlake.operators.clean import build_code_map
from cohortlake.operators.reshape import expand_wide
from cohortlake.plans.assays import merge_biospecimen_sources

from .conftest import rows


def test_histogram_bins_hold_their_own_bounds(spark):
    values = [0.1 * i for i in range(11)]
    found = histogram(spark.createDataFrame([(v,) for v in values], "v double"), "v", 10).orderBy("bin").collect()
    for row in found:
        last = row["bin"] == 10
        assert row["n"] == sum(row["lo"] <= v and (v < row["hi"] or last) for v in values)
    assert sum(row["n"] for row in found) == 11


def test_blanks_of_fragment_terms_count(spark):
    texts = spark.createDataFrame([("vitiligo",), ("low activity",), ("vit d",)], "text string")
    codes = spark.createDataFrame([(24, "Supplement"), (25, "Other")], "code long, label string")
    lexicon = spark.createDataFrame([("vit ", 24, "fragment")], "term string, code long, tier string")
    assert rows(build_code_map(texts, codes, lexicon)) == [("low activity", 25, 5), ("vit d", 24, 4), ("vitiligo", 25, 5)]


def test_wide_names_that_differ_in_case(spark):
    long = spark.createDataFrame([(1, "Abc", "x"), (1, "abc", "y"), (2, "abc", "z")], "k long, feature string, value string")
    wide = expand_wide(long, ["k"])
    assert wide.columns == ["k", "Abc", "abc_2"]
    assert rows(wide) == [(1, "x", "y"), (2, None, "z")]


def test_row_order_has_no_upper_limit(spark):
    df = spark.createDataFrame([("a", 2**41), ("b", 1), ("a", 5)], "src_file string, src_row long")
    ordered = with_file_order(df).orderBy("_ord").select("src_file", "src_row").collect()
    assert [tuple(row) for row in ordered] == [("a", 5), ("a", 2**41), ("b", 1)]


def test_source_selection(spark, data_dir):
    from cohortlake.plans.assays import SOURCE_ORDER

    nothing = merge_biospecimen_sources(spark, f"{data_dir}/sf0.001", exclude=SOURCE_ORDER)
    assert nothing.count() == 0 and nothing.columns == ["patno", "event_id", "column", "value"]
    with pytest.raises(ValueError, match="unknown assay sources"):
        merge_biospecimen_sources(spark, f"{data_dir}/sf0.001", include=["no_such_source"])
