"""Treatment, survival, progression, protein levels and coverage on small tables worked out by hand."""

import datetime
import math

import pytest

from cohortlake.plans.outcomes import (
    doses_in_force,
    motor_progression,
    protein_cohort_difference,
    survival_table,
    treatment_free_survival,
    visit_data_coverage,
)
from cohortlake.sources.tables import FORM_TABLES

from .conftest import rows


def day(text):
    return datetime.date.fromisoformat(text)


def save(spark, folder, name, data, schema):
    spark.createDataFrame(data, schema).write.parquet(str(folder / f"{name}.parquet"))


def test_doses_in_force(spark):
    """Starts and stops count on their own day; a factor applies to the levodopa in force."""
    march, april, may = day("2015-03-01"), day("2015-04-01"), day("2015-05-01")
    visits = spark.createDataFrame(
        [("a", "BL", march), ("a", "V01", april), ("a", "V02", may), ("a", "SC", day("2014-01-01")), ("b", "BL", march)],
        "patno string, event_id string, visit_date date")
    meds = spark.createDataFrame(
        [("a", "Sinemet CR", march, april, 300.0, None), ("a", "Comtan", april, None, None, 0.5), ("a", "ropinirole", march, march, 0.2, None),
         ("a", None, april, None, None, None), ("a", "levodopa", None, None, 900.0, None), ("a", "levodopa", may, march, 900.0, None),
         ("c", "levodopa", march, None, 100.0, None)],
        "patno string, ledtrt string, startdt date, stopdt date, ledd_value double, ledd_factor double")
    assert rows(doses_in_force(visits, meds)) == [
        ("a", "BL", march, 2, 0, 300.0, 300.2), ("a", "SC", day("2014-01-01"), 0, 0, 0.0, 0.0),
        ("a", "V01", april, 3, 1, 300.0, 450.0), ("a", "V02", may, 2, 1, 0.0, 0.0), ("b", "BL", march, 0, 0, 0.0, 0.0)]


def test_survival_table(spark):
    """Subjects who leave lower the number at risk, not the estimate."""
    times = spark.createDataFrame(
        [(1, 2, True), (1, 2, False), (1, 5, True), (1, 9, False), (None, 3, True)], "cohort long, months long, event boolean")
    assert rows(survival_table(times, "cohort")) == [
        (1, 2, 4, 1, 1, 0.75), (1, 5, 2, 1, 0, 0.375), (1, 9, 1, 0, 1, 0.375), (None, 3, 1, 1, 0, 0.0)]


def test_treatment_free_survival(spark, tmp_path):
    """A treated subject, one who left, one treated at once (left out) and one of two cohorts."""
    save(spark, tmp_path, "participants", [("a", 1, "01/2015"), ("a", 1, "03/2015"), ("b", 1, "1/2015"), ("c", 1, "01/2015"), ("d", 1, "01/2015"),
                                           ("d", 2, None), ("e", 1, "bad")], "patno string, cohort long, enroll_date string")
    save(spark, tmp_path, "ledd_meds", [("a", "levodopa", "01/2016"), ("a", "Akineton", "02/2015"), ("c", "x", "01/2015"), ("z", "x", "01/2019")],
         "patno string, ledtrt string, startdt string")
    for table in FORM_TABLES:
        save(spark, tmp_path, table, [("a", "01/2020"), ("b", "12/2015"), ("b", "02/2016"), ("d", "02/2015"), ("e", "02/2015")], "patno string, infodt string")
    assert rows(treatment_free_survival(spark, str(tmp_path))) == [(1, 12, 2, 1, 0, 0.5), (1, 13, 1, 0, 1, 0.5), (None, 1, 1, 0, 1, 1.0)]


def test_motor_progression(spark, tmp_path):
    """Two points a year apart rise by 4, a copy counts once, a second record is a point."""
    save(spark, tmp_path, "participants", [("a", 1), ("b", 2)], "patno string, cohort long")
    save(spark, tmp_path, "updrs_part2", [
        (1, "a", "BL", 2), (1, "a", "BL", 2), (2, "a", "V04", 6), (3, "a", "V06", 10), (4, "a", "U01", 50), (5, "a", "V04", None),
        (6, "b", "BL", 3), (7, "b", "V04", 3), (8, "b", "V04", 9), (9, "c", "BL", 7), (10, "c", "V02", 7), (11, "c", "R20", 7)],
        "rec_id long, patno string, event_id string, np2ptot long")
    assert rows(motor_progression(spark, str(tmp_path))) == [("a", 1, 3, 0, 24, 4.0), ("c", None, 3, 0, 162, 0.0)]


def test_protein_cohort_difference(spark, tmp_path):
    """A subject measured three times counts once; without spread there is no statistic."""
    save(spark, tmp_path, "participants", [("1", 1), ("2", 1), ("3", 2), ("4", 2), ("5", 4)], "patno string, cohort long")
    measured = [("SUBJ-1", "p", 1.0), ("1", "p", 2.0), ("1", "p", 3.0), ("2", "p", 4.0), ("3", "p", 0.0), ("4", "p", 2.0), ("5", "p", 99.0),
                ("4", "p", math.nan), ("4", "p", None), ("1", "q", 2.0), ("2", "q", 2.0), ("3", "q", 1.0), ("4", "q", 1.0), ("1", "r", 1.0)]
    save(spark, tmp_path, "npx_results", [(patno, "BL", 9, "O_P_9_CSF_x.csv", name, "A", npx) for patno, name, npx in measured]
         + [("1", "V01", 9, "O_P_9_CSF_x.csv", "p", "A", 50.0)],
         "patno string, event_id string, projectid long, src_file string, uniprot string, assay string, npx double")
    p, q = rows(protein_cohort_difference(spark, str(tmp_path)))
    assert p[:9] == (9, "CSF", "p", "A", 2, 2, 3.0, 1.0, 2.0) and p[9] == pytest.approx(2**0.5)
    assert q == (9, "CSF", "q", "A", 2, 2, 2.0, 1.0, 1.0, None)


def test_visit_data_coverage(spark, tmp_path):
    """Rows without values count, rows without a visit do not."""
    for table in (*FORM_TABLES, "npx_results"):
        save(spark, tmp_path, table, [("SUBJ-a", "BL"), ("a", "BL"), ("a", None)], "patno string, event_id string")
    save(spark, tmp_path, "assay_results", [("a", "BL"), ("b", "BL"), ("b", "V01")], "patno string, clinical_event string")
    assert rows(visit_data_coverage(spark, str(tmp_path))) == [("BL", 2, 1, 1, 1, 1, 2, 1, 1), ("V01", 1, 0, 0, 0, 0, 1, 0, 0)]
