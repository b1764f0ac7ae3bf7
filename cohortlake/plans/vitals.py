"""Vital-signs and parkinsonism-feature jobs: blood-pressure bands and the
cohort questions asked of them (discordance, stability, shares per visit,
trends by medication exposure, BMI, weight distribution, feature scores)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import months_from_baseline
from ..functions.clinical import BP_LABELS
from ..operators import analysis as A
from ..operators.clean import band_blood_pressure, recode_uncertain
from ..operators.columns import contains_any_lower
from ..operators.reshape import max_matrix, melt_counts
from ..sources.tables import read_table
from .sqlrules import months_sql

FEATURES = ["featbrady", "featposins", "featrigid", "feattremor"]
PRESSURES = ["syssup", "diasup", "sysstnd", "diastnd"]


def _vitals(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "vital_signs")


def _features(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "parkinsonism_features")


def distinct_records(df: DataFrame) -> DataFrame:
    """Drop exact copies of a record (rows equal in ``rec_id`` are copies). Filter and select
    first: copies are equal in every column, and the scan then reads and shuffles less."""
    return df.dropDuplicates(["rec_id"])


def clean_vital_signs(spark: SparkSession, root: str) -> DataFrame:
    """Every vital-signs row with supine and standing band codes and labels."""
    v = _vitals(spark, root).select("rec_id", "patno", "event_id", *PRESSURES)
    return band_blood_pressure(v)


def band_sql(sys: str, dia: str) -> str:
    return (
        f"CASE WHEN {sys} IS NULL OR {dia} IS NULL THEN NULL WHEN {sys} < 120 AND {dia} < 80 THEN 0 "
        f"WHEN {sys} < 130 AND {dia} < 80 THEN 1 WHEN {sys} < 140 OR {dia} < 90 THEN 2 "
        f"WHEN {sys} >= 180 OR {dia} >= 120 THEN 4 ELSE 3 END"
    )


def label_sql(code: str) -> str:
    whens = " ".join(f"WHEN {code} = {k} THEN '{v}'" for k, v in BP_LABELS.items())
    return f"CASE {whens} END"


CLEAN_VITAL_SIGNS_SQL = f"""
SELECT rec_id, patno, event_id, syssup, diasup, sysstnd, diastnd,
  {band_sql('syssup', 'diasup')}::BIGINT AS sup_bp_code, {label_sql(band_sql('syssup', 'diasup'))} AS sup_bp_label,
  {band_sql('sysstnd', 'diastnd')}::BIGINT AS stnd_bp_code, {label_sql(band_sql('sysstnd', 'diastnd'))} AS stnd_bp_label
FROM vital_signs
"""


def discordant_subjects(spark: SparkSession, root: str) -> DataFrame:
    """Number of subjects whose supine and standing bands differ on some row."""
    b = clean_vital_signs(spark, root)
    return A.subject_count(b, "patno", b.sup_bp_code != b.stnd_bp_code)


DISCORDANT_SUBJECTS_SQL = f"""
SELECT count(DISTINCT patno) AS n_subjects FROM ({CLEAN_VITAL_SIGNS_SQL}) b
WHERE sup_bp_code IS NOT NULL AND stnd_bp_code IS NOT NULL AND sup_bp_code <> stnd_bp_code
"""


def stable_subjects(spark: SparkSession, root: str) -> DataFrame:
    """Number of subjects with exactly one distinct supine band over the study."""
    return A.single_label_subjects(clean_vital_signs(spark, root), "patno", "sup_bp_code")


STABLE_SUBJECTS_SQL = f"""
SELECT count(*) AS n_subjects FROM (
  SELECT patno FROM ({CLEAN_VITAL_SIGNS_SQL}) b WHERE sup_bp_code IS NOT NULL
  GROUP BY patno HAVING count(DISTINCT sup_bp_code) = 1) s
"""


def share_by_visit(spark: SparkSession, root: str) -> DataFrame:
    """Percentage of each supine band label among the banded rows of each visit."""
    v = _vitals(spark, root).where("syssup IS NOT NULL AND diasup IS NOT NULL").select("rec_id", "event_id", *PRESSURES)
    b = band_blood_pressure(distinct_records(v))
    b = b.where(F.col("sup_bp_code").isNotNull()).select("event_id", F.col("sup_bp_label").alias("label"))
    return A.share_within(b, "event_id", "label").select("event_id", "label", "n", "pct")


SHARE_BY_VISIT_SQL = f"""
WITH d AS (SELECT DISTINCT ON (rec_id) * FROM vital_signs),
b AS (SELECT event_id, {label_sql(band_sql('syssup', 'diasup'))} AS label FROM d WHERE {band_sql('syssup', 'diasup')} IS NOT NULL),
c AS (SELECT event_id, label, count(*) AS n FROM b GROUP BY event_id, label)
SELECT event_id, label, n, 100.0 * n / sum(n) OVER (PARTITION BY event_id) AS pct FROM c
"""


def ever_on_drug(spark: SparkSession, root: str, drug: str = "levodopa") -> DataFrame:
    """Subjects with a dopaminergic log row whose drug name contains ``drug`` (any case)."""
    meds = read_table(spark, root, "ledd_meds")
    return meds.where(contains_any_lower("ledtrt", [drug])).select("patno").distinct()


def blood_pressure_by_ledd_exposure(spark: SparkSession, root: str, drug: str = "levodopa") -> DataFrame:
    """n, mean and sample deviation of supine systolic pressure per study month,
    for subjects ever on ``drug`` against those never on it."""
    v = distinct_records(_vitals(spark, root).where("syssup IS NOT NULL").select("rec_id", "patno", "event_id", "syssup"))
    v = v.withColumn("months", months_from_baseline("event_id")).where(F.col("months").isNotNull())
    out = A.trend_by_exposure(v, ever_on_drug(spark, root, drug), "patno", "months", "syssup")
    return out.select("months", "exposed", "n", F.col("mean").alias("mean_sys"), F.col("sd").alias("sd_sys"))


def attach_subject_flags(spark: SparkSession, root: str, drug: str = "levodopa") -> DataFrame:
    """Every vital-signs row with flag 1 when its subject was ever on ``drug``, else null."""
    flags = ever_on_drug(spark, root, drug).withColumn("flag", F.lit(1).cast("bigint"))
    v = _vitals(spark, root).select("rec_id", "patno", "event_id", "syssup")
    return v.join(flags, "patno", "left").select("rec_id", "patno", "event_id", "syssup", "flag")


ATTACH_SUBJECT_FLAGS_SQL = """
WITH f AS (SELECT DISTINCT patno, 1::BIGINT AS flag FROM ledd_meds WHERE lower(ledtrt) LIKE '%levodopa%')
SELECT v.rec_id, v.patno, v.event_id, v.syssup, f.flag FROM vital_signs v LEFT JOIN f ON v.patno = f.patno
"""


def body_mass_index(spark: SparkSession, root: str) -> DataFrame:
    """BMI of every vital-signs row from weight (kg) and height (cm), uncleaned."""
    v = _vitals(spark, root)
    return v.select("rec_id", A.body_mass_index("wgtkg", "htcm").alias("bmi"))


BODY_MASS_INDEX_SQL = """
SELECT rec_id, CASE WHEN wgtkg IS NULL OR htcm IS NULL OR isnan(wgtkg) OR isnan(htcm) OR htcm = 0 THEN NULL
  ELSE wgtkg / pow(htcm / 100.0, 2) END AS bmi FROM vital_signs
"""


def weight_histogram(spark: SparkSession, root: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of weight from its minimum to its maximum."""
    return A.histogram(_vitals(spark, root), "wgtkg", bins)


WEIGHT_HISTOGRAM_SQL = """
WITH v AS (SELECT wgtkg AS v FROM vital_signs WHERE wgtkg IS NOT NULL AND NOT isnan(wgtkg)),
b AS (SELECT min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 20 AS w FROM v),
bins AS (SELECT range AS bin FROM range(1, 21)),
c AS (SELECT CASE WHEN b.w = 0 THEN 1
                  ELSE (SELECT max(bins.bin) FROM bins WHERE b.lo + (bins.bin - 1) * b.w <= v.v) END AS bin, count(*) AS n
      FROM v, b GROUP BY 1)
SELECT bins.bin, b.lo + (bins.bin - 1) * b.w AS lo, b.lo + bins.bin * b.w AS hi, coalesce(c.n, 0) AS n
FROM bins CROSS JOIN b LEFT JOIN c ON bins.bin = c.bin
"""


def clean_parkinsonism_features(spark: SparkSession, root: str, uncertain: float | None = 0.5) -> DataFrame:
    """Every feature row with the uncertain answer 2 recoded to ``uncertain``."""
    f = _features(spark, root).select("rec_id", "patno", "event_id", *FEATURES)
    return recode_uncertain(f, FEATURES, uncertain)


CLEAN_PARKINSONISM_FEATURES_SQL = "SELECT rec_id, patno, event_id, " + ", ".join(
    f"CASE WHEN {c} = 2 THEN 0.5 ELSE {c} END::DOUBLE AS {c}" for c in FEATURES
) + " FROM parkinsonism_features"


def feature_max_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Highest recorded finding per subject and feature, 0 when never recorded."""
    return max_matrix(_features(spark, root), "patno", FEATURES)


FEATURE_MAX_MATRIX_SQL = " UNION ALL ".join(
    f"SELECT patno, '{c}' AS feature, coalesce(max({c}), 0) AS max_value FROM parkinsonism_features GROUP BY patno"
    for c in FEATURES
)


def feature_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per feature and value after unpivoting the four features."""
    return melt_counts(_features(spark, root).select(*FEATURES), FEATURES)


FEATURE_VALUE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, {c} AS value, count(*) AS n FROM parkinsonism_features GROUP BY {c}" for c in FEATURES
)


def feature_prevalence(spark: SparkSession, root: str, visits=None) -> DataFrame:
    """Share of rows in which each feature is present (1 or 2); null counts as absent."""
    f = _features(spark, root)
    if visits is not None:
        f = f.where(F.col("event_id").isin(list(visits)))
    return A.feature_prevalence(f, FEATURES)


FEATURE_PREVALENCE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, count(*) AS n_rows, avg(CASE WHEN {c} > 0 THEN 1.0 ELSE 0.0 END) AS share FROM parkinsonism_features"
    for c in FEATURES
)


def baseline_parkinsonism_score(spark: SparkSession, root: str, visits=("BL",)) -> DataFrame:
    """Rows per (visit, feature count) at the chosen visits; null features count 0."""
    f = _features(spark, root).where(F.col("event_id").isin(list(visits)))
    f = distinct_records(f.select("rec_id", "event_id", *FEATURES))
    scored = f.select("event_id", A.row_score(FEATURES).cast("bigint").alias("score"))
    return scored.groupBy("event_id", "score").agg(F.count(F.lit(1)).alias("n"))


BASELINE_PARKINSONISM_SCORE_SQL = f"""
SELECT event_id, ({' + '.join(f'coalesce({c}, 0)' for c in FEATURES)})::BIGINT AS score, count(*) AS n
FROM (SELECT DISTINCT ON (rec_id) * FROM parkinsonism_features) f WHERE event_id IN ('BL')
GROUP BY ALL
"""


def baseline_no_feature_count(spark: SparkSession, root: str) -> DataFrame:
    """Subjects whose baseline rows show no feature as present (1 or 2)."""
    f = _features(spark, root).where(F.col("event_id") == "BL")
    present = F.lit(False)
    for c in FEATURES:
        present = present | F.coalesce(F.col(c).isin(1, 2), F.lit(False))
    per = f.groupBy("patno").agg(F.max(present).alias("any_present"))
    return per.agg(F.count_if(~F.col("any_present")).cast("bigint").alias("n_subjects"))


BASELINE_NO_FEATURE_COUNT_SQL = f"""
SELECT count(*) AS n_subjects FROM (
  SELECT patno FROM parkinsonism_features WHERE event_id = 'BL' GROUP BY patno
  HAVING NOT bool_or({' OR '.join(f'coalesce({c} IN (1, 2), false)' for c in FEATURES)})) s
"""


BLOOD_PRESSURE_BY_LEDD_EXPOSURE_SQL = f"""
WITH e AS (SELECT DISTINCT patno FROM ledd_meds WHERE lower(ledtrt) LIKE '%levodopa%'),
v AS (SELECT patno, {months_sql('event_id')} AS months, syssup FROM (SELECT DISTINCT ON (rec_id) * FROM vital_signs) d
      WHERE syssup IS NOT NULL)
SELECT months, e.patno IS NOT NULL AS exposed, count(syssup) AS n, avg(syssup) AS mean_sys, stddev_samp(syssup) AS sd_sys
FROM v LEFT JOIN e ON v.patno = e.patno WHERE months IS NOT NULL GROUP BY ALL
"""
