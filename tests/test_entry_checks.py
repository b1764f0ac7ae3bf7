"""Totals and late entry on small forms with results worked out by hand."""

from cohortlake.plans.entry_checks import checked_totals, late_entry_audit, total_score_check, weight_units_check
from cohortlake.sources.tables import FORM_TABLES

from .conftest import rows


def test_totals_are_checked_where_all_items_are_known(spark):
    form = spark.createDataFrame(
        [(1, "a", "BL", 1, 2, 3), (1, "a", "BL", 1, 2, 3), (2, "a", None, 1, 2, 4), (3, "b", "BL", None, 2, 2), (4, "b", "BL", 0, 0, None)],
        "rec_id long, patno string, event_id string, np1cog long, np1hall long, np1rtot long")
    assert rows(checked_totals(form, "f", "np1rtot", "np1"), "rec_id", "recorded", "item_sum") == [(1, 3, 3), (2, 4, 3)]


def test_wrong_totals_come_with_their_visit(spark, data_dir):
    found = total_score_check(spark, f"{data_dir}/sf0.001").collect()
    assert found and all(row["recorded"] != row["item_sum"] and 0 < row["visit_wrong"] <= row["visit_checked"] for row in found)


def test_late_entry(spark, tmp_path):
    form = spark.createDataFrame(
        [(1, "BL", "11/2015", "01/2016"), (2, "BL", "11/2015", "11/2016"), (2, "BL", "11/2015", "11/2016"), (3, "BL", None, "01/2016"),
         (4, None, "bad", "01/2016")], "rec_id long, event_id string, infodt string, orig_entry string")
    for table in FORM_TABLES:
        form.write.parquet(str(tmp_path / f"{table}.parquet"))
    found = rows(late_entry_audit(spark, str(tmp_path)).where("table = 'vital_signs'").drop("table"))
    assert found == [("BL", 3, 2, 1, 0.5, 12), (None, 1, 0, 0, None, None)]


def test_weights_in_pounds(spark, tmp_path):
    spark.createDataFrame(
        [(1, "a", "BL", 70.0, 200.0), (2, "a", "V01", 72.0, 200.0), (3, "a", "V02", 154.0, 200.0), (3, "a", "V02", 154.0, 200.0),
         (4, "a", "V03", float("nan"), 200.0), (5, "b", "BL", 160.0, 170.0), (6, "c", "BL", 50.0, None), (7, "c", None, 110.0, None),
         (8, "d", "BL", 60.0, 160.0), (9, "d", "V01", 60.0, 160.0), (10, "d", "V02", -1.0, 160.0)],
        "rec_id long, patno string, event_id string, wgtkg double, htcm double").write.parquet(str(tmp_path / "vital_signs.parquet"))
    found = rows(weight_units_check(spark, str(tmp_path)), "patno", "rec_id", "usual_kg", "bmi_recorded", "n_subject")
    assert found == [("a", 3, 71.0, 38.5, 1), ("c", 7, 50.0, None, 1)]
