"""Condition pairs, plate shifts, correlations, matched controls and release changes, worked out by hand."""

import math

from cohortlake.plans.findings import (
    condition_pairs,
    matched_controls,
    numbered_levels,
    plate_corrected_npx,
    protein_score_correlation,
    record_changes,
    with_mean_rank,
    with_place,
)

from .conftest import rows, sort_rows
from .test_outcomes import save

PANEL = "patno string, event_id string, plateid string, uniprot string, npx double, src_row long, src_file string, projectid long, assay string"


def panel(data):
    return [(*row, at, "O_P_9_CSF_x.csv", 9, "A") for at, row in enumerate(data)]


def test_condition_pairs(spark):
    """Repeats count once, unlisted codes are no conditions, subjects without any still count."""
    meds = spark.createDataFrame(
        [("a", 1), ("a", 1), ("a", 2), ("b", 1), ("b", 2), ("b", 3), ("c", 99), ("d", None), ("e", 3)], "patno string, cmindc long")
    codes = spark.createDataFrame([(1, "one"), (2, "two"), (3, "three"), (4, "four")], "code long, label string")
    assert rows(condition_pairs(meds, codes)) == [
        (1, 2, "one", "two", 2, 2, 2, 5, 2.5), (1, 3, "one", "three", 2, 2, 1, 5, 1.25), (2, 3, "two", "three", 2, 2, 1, 5, 1.25)]
    assert condition_pairs(meds.limit(0), codes).count() == 0


def test_plate_corrected_npx(spark, tmp_path):
    """Plate B reads two units higher for the bridging subject; plate C has no such value."""
    save(spark, tmp_path, "npx_results", panel([
        ("SUBJ-100007", "BL", "A", "p", 1.0), ("100007", "BL", "B", "p", 3.0), ("100007", "BL", "A", "q", 5.0), ("100007", "BL", "B", "q", 7.0),
        ("1", "BL", "B", "p", 4.0), ("1", "BL", "B", "p", math.nan), ("1", "BL", "C", "p", 4.0), ("100007", "BL", "C", "p", None)]), PANEL)
    found = rows(plate_corrected_npx(spark, str(tmp_path)), "src_row", "npx", "shift", "corrected")
    assert found == [(0, 1.0, -1.0, 2.0), (1, 3.0, 1.0, 2.0), (2, 5.0, -1.0, 6.0), (3, 7.0, 1.0, 6.0), (4, 4.0, 1.0, 3.0),
                     (5, None, 1.0, None), (6, 4.0, None, None), (7, None, None, None)]


def test_protein_score_correlation(spark, tmp_path):
    """Ties share a rank, repeated measurements are one point, and a flat score has no correlation."""
    save(spark, tmp_path, "npx_results", panel([
        ("1", "BL", "A", "p", 1.0), ("SUBJ-1", "BL", "A", "p", 3.0), ("2", "BL", "A", "p", 2.0), ("3", "BL", "A", "p", 9.0),
        ("3", None, "A", "p", 0.0), ("1", "BL", "A", "q", 1.0), ("2", "BL", "A", "q", 1.5)]), PANEL)
    schema = "rec_id long, patno string, event_id string, {} long"
    save(spark, tmp_path, "updrs_part2", [(1, "1", "BL", 5), (1, "1", "BL", 5), (2, "2", "BL", 6), (3, "3", "BL", 7), (4, "3", None, 1)],
         schema.format("np2ptot"))
    save(spark, tmp_path, "cognition_scores", [(1, "1", "BL", 5), (2, "2", "BL", 5), (3, "3", "BL", 5)], schema.format("mcatot"))
    # Levels 2, 2 and 9 have ranks 1.5, 1.5 and 3.
    assert rows(protein_score_correlation(spark, str(tmp_path)), "uniprot", "score", "n", "rho") == [
        ("p", "mcatot", 3, None), ("p", "np2ptot", 3, round(3 / math.sqrt(12), 8))]


def test_levels_are_sent_with_a_number_for_their_protein(spark):
    """Names stay behind, and proteins with missing names keep their rows apart."""
    levels = [("1", "BL", 9, "CSF", "p", None, 1.0), ("1", "BL", 9, "CSF", None, "p", 2.0), (None, "BL", None, None, None, None, 3.0)]
    schema = "patno string, event_id string, projectid long, tissue string, uniprot string, assay string"
    proteins = spark.createDataFrame([(*row[2:6], at) for at, row in enumerate(levels)], schema.split("string, ", 2)[2] + ", protein long")
    sent = numbered_levels(spark.createDataFrame(levels + levels[:1], schema + ", npx double"), proteins)
    assert sent.columns == ["patno", "event_id", "protein", "npx"]
    assert rows(sent) == sort_rows([("1", "BL", 0, 1.0), ("1", "BL", 0, 1.0), ("1", "BL", 1, 2.0), (None, "BL", 2, 3.0)])


def test_matched_controls(spark, tmp_path):
    save(spark, tmp_path, "participants", [
        ("a", 1, 0, 60.5), ("b", 1, 0, 60.1), ("c", 1, 1, 60.0), ("d", 1, None, 50.0), ("e", 1, 0, math.nan), ("f", 1, 0, 60.9),
        ("x", 2, 0, 60.9), ("y", 2, 0, 60.2), ("y", 2, 0, 61.0), ("z", 2, 1, 61.0), ("v", 1, 0, 60.0), ("v", 2, 0, 60.0)],
        "patno string, cohort long, sex long, enroll_age double")
    assert rows(matched_controls(spark, str(tmp_path))) == sort_rows([
        ("a", 0, 60.5, "x", 60.9), ("b", 0, 60.1, "y", 60.2), ("c", 1, 60.0, None, None), ("d", None, 50.0, None, None),
        ("e", 0, None, None, None), ("f", 0, 60.9, None, None)])


def test_places_go_on_over_steps(spark):
    data = [(group, step, value) for group in ("a", None) for step in (1, 2, None) for value in (1, 2)]
    found = with_place(spark.createDataFrame(data, "g string, step int, v int"), ["g"], "step", ["v"])
    places = {None: 0, 1: 2, 2: 4}
    assert rows(found) == sort_rows([(g, step, v, places[step] + v) for g, step, v in data])


def test_record_changes(spark):
    """A copy is no change, case and blanks are; a column of one release only is null in the other."""
    old = spark.createDataFrame([(1, "a", "x", 1.0), (1, "a", "x", 1.0), (2, "b", None, None), (3, "c", "x", 2.5)],
                                "rec_id long, patno string, note string, size double")
    new = spark.createDataFrame([(1, "a", "x", 1), (2, "z", "X ", None), (4, None, "x", 3)], "rec_id long, patno string, note string, extra long")
    assert rows(record_changes(old, new)) == sort_rows([
        (1, "a", "changed", "size", "1.0", None), (1, "a", "changed", "extra", None, "1"), (2, "z", "changed", "patno", "b", "z"),
        (2, "z", "changed", "note", None, "X "), (3, "c", "removed", None, None, None), (4, None, "added", None, None, None)])


def test_mean_ranks_send_the_points_once(spark, tmp_path):
    """Equal values share a rank, also beside others in the same step; earlier steps count."""
    data = [("a", 1.001, 1.0), ("a", 1.002, 2.5), ("a", 1.002, 2.5), ("a", 3.0, 4.0), ("b", -1.0, 1.0)]
    save(spark, tmp_path, "points", [row[:2] for row in data], "g string, v double")
    ranked = with_mean_rank(spark.read.parquet(str(tmp_path / "points.parquet")), "g", "v", "rank")
    # Besides the points, only the counts of steps are sent: to add them up, and to put them in order.
    assert ranked._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") <= 4
    assert rows(ranked) == sort_rows(data)
