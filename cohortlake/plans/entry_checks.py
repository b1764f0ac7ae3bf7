"""Checks of how form records were keyed in: totals that do not add up, late entry, and weights
in the wrong unit."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import parse_month
from ..operators.analysis import body_mass_index
from ..sources.tables import FORM_TABLES, read_table, save_table

LATE_MONTHS = 12
POUND_KG = 0.45359237
POUNDS_FROM = 1.8  # times the usual weight; a pound figure is 2.2 times the kilograms
# Table, its total, and the prefix of the items that the total should add up.
TOTALS = [
    ("updrs_part1", "np1rtot", "np1"),
    ("updrs_part2", "np2ptot", "np2"),
    ("score_sheets", "np1rtot", "np1"),
    ("score_sheets", "np2ptot", "np2"),
    ("score_sheets", "mcatot", "mca"),
]


def checked_totals(form: DataFrame, table: str, total: str, prefix: str) -> DataFrame:
    """Every record whose total and items are all known, once, with the sum of its items."""
    items = [name for name in form.columns if name.startswith(prefix) and name != total]
    # A sum with a null item is null.
    added = reduce(Column.__add__, [F.col(name).cast("long") for name in items])
    return form.select(
        F.lit(table).alias("table"), F.lit(total).alias("total"), "rec_id", "patno", "event_id",
        F.col(total).cast("long").alias("recorded"), added.alias("item_sum"),
    ).where("recorded IS NOT NULL AND item_sum IS NOT NULL").dropDuplicates(["rec_id"])


def total_score_check(spark: SparkSession, root: str, visits_out: str | None = None) -> DataFrame:
    """Records whose recorded total differs from the sum of its items, with how many records of
    the visit were checked and how many differ. The counts of all visits, also those without a
    difference, are written to ``visits_out`` (default: a fresh shared folder)."""
    checked = reduce(DataFrame.unionByName, [
        checked_totals(read_table(spark, root, table), table, total, prefix) for table, total, prefix in TOTALS])
    wrong = F.col("recorded") != F.col("item_sum")
    visits = save_table(checked.groupBy("table", "total", "event_id").agg(
        F.count("*").alias("visit_checked"), F.count_if(wrong).alias("visit_wrong")), "total-checks", visits_out)
    found, counts = checked.where(wrong).alias("found"), visits.alias("counts")
    same_visit = reduce(Column.__and__, [
        F.col(f"found.{name}").eqNullSafe(F.col(f"counts.{name}")) for name in ("table", "total", "event_id")])
    return found.join(counts, same_visit).select("found.*", "visit_checked", "visit_wrong")


def late_entry_audit(spark: SparkSession, root: str, months: int = LATE_MONTHS) -> DataFrame:
    """Per form and visit: records, those with both months known, those entered at least
    ``months`` calendar months after the visit, their share, and the longest delay."""
    number = lambda name: F.year(parse_month(name)) * 12 + F.month(parse_month(name))
    delay = (number("orig_entry") - number("infodt")).cast("long")
    records = reduce(DataFrame.unionByName, [
        read_table(spark, root, table).select("rec_id", "event_id", delay.alias("delay")).dropDuplicates(["rec_id"])
        .select(F.lit(table).alias("table"), "event_id", "delay") for table in FORM_TABLES])
    counted = records.groupBy("table", "event_id").agg(
        F.count("*").alias("n_records"), F.count("delay").alias("n_dated"),
        F.count_if(F.col("delay") >= months).alias("n_late"), F.max("delay").alias("max_delay"))
    share = F.when(F.col("n_dated") > 0, F.col("n_late") / F.col("n_dated"))
    return counted.select("table", "event_id", "n_records", "n_dated", "n_late", share.alias("share"), "max_delay")


def weight_units_check(spark: SparkSession, root: str, factor: float = POUNDS_FROM) -> DataFrame:
    """Weights that look like pounds: more than ``factor`` times the median of the subject's
    other records. Each comes with the weight and body-mass index it would give in kilograms.

    Medians are taken over the distinct weights of a subject and how often each occurs, so
    a subject with very many records is reduced before the shuffle.
    """
    records = read_table(spark, root, "vital_signs").where("wgtkg > 0 AND NOT isnan(wgtkg)").select(
        "rec_id", "patno", "event_id", "wgtkg", "htcm").dropDuplicates(["rec_id"])
    subject = Window.partitionBy("patno")
    weights = records.groupBy("patno", "wgtkg").agg(F.count("*").alias("n")).withColumn(
        "end", F.sum("n").over(subject.orderBy("wgtkg"))).withColumn("total", F.sum("n").over(subject))

    def other(place: Column) -> Column:
        """The weight at a place, from 0, in the sorted records other than the row's own."""
        at = lambda where: F.max(F.when((F.col("end") - F.col("n") <= where) & (where < F.col("end")), F.col("wgtkg"))).over(subject)
        return F.when(place < F.col("end") - 1, at(place)).otherwise(at(place + 1))

    middle = [F.floor((F.col("total") - 2) / 2), F.floor((F.col("total") - 1) / 2)]
    usual = weights.select("patno", "wgtkg", "total", ((other(middle[0]) + other(middle[1])) / 2).alias("usual_kg"))
    found = records.join(usual.where((F.col("total") > 1) & (F.col("wgtkg") > factor * F.col("usual_kg"))), ["patno", "wgtkg"])
    height = F.when((F.col("htcm") > 0) & ~F.isnan("htcm"), F.col("htcm"))
    return found.withColumn("converted_kg", F.col("wgtkg") * POUND_KG).withColumn("htcm", height).select(
        "patno", "rec_id", "event_id", "wgtkg", "usual_kg", "converted_kg",
        body_mass_index("wgtkg", "htcm").alias("bmi_recorded"), body_mass_index("converted_kg", "htcm").alias("bmi_converted"),
        F.count("*").over(subject).alias("n_subject"))


WEIGHT_UNITS_CHECK_SQL = """
WITH r AS (SELECT DISTINCT ON (rec_id) * FROM vital_signs WHERE wgtkg > 0 AND NOT isnan(wgtkg)),
u AS (SELECT a.rec_id, median(b.wgtkg) AS usual_kg FROM r a JOIN r b ON a.patno = b.patno AND a.rec_id <> b.rec_id GROUP BY a.rec_id)
SELECT patno, rec_id, event_id, wgtkg, usual_kg, wgtkg * 0.45359237 AS converted_kg,
  CASE WHEN htcm > 0 AND NOT isnan(htcm) THEN wgtkg / pow(htcm / 100, 2) END AS bmi_recorded,
  CASE WHEN htcm > 0 AND NOT isnan(htcm) THEN wgtkg * 0.45359237 / pow(htcm / 100, 2) END AS bmi_converted,
  count(*) OVER (PARTITION BY patno) AS n_subject
FROM r JOIN u USING (rec_id) WHERE wgtkg > 1.8 * usual_kg
"""
