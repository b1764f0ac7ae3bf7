"""Cohort-level questions over the subject table and the visit forms:
summaries per cohort, contingency tables, per-visit distributions, visit
ordering and the study calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import analysis as A
from ..operators.clean import add_visit_months
from ..operators.merge import intersect_on
from ..operators.reshape import crosstab, max_matrix
from ..sources.tables import read_table
from .sqlrules import months_sql, rank_sql
from .vitals import FEATURES, distinct_records


def _participants(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "participants")


def subject_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Each subject's cohort when its non-null cohorts agree, else null."""
    return A.subject_attribute(_participants(spark, root), "patno", "cohort")


SUBJECT_COHORTS_SQL = """
SELECT patno, CASE WHEN count(DISTINCT cohort) = 1 THEN max(cohort) END AS cohort FROM participants GROUP BY patno
"""


def cohort_summary(spark: SparkSession, root: str) -> DataFrame:
    """Head count, sex split and mean enrolment age per cohort, from each
    subject's first row (earliest last_update, then status_date)."""
    first = A.first_rows(_participants(spark, root), "patno", ["last_update", "status_date"], ["cohort", "sex", "enroll_age"])
    return A.cohort_summary(first)


COHORT_SUMMARY_SQL = """
WITH f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY patno ORDER BY last_update, status_date NULLS LAST,
             cohort NULLS FIRST, sex NULLS FIRST, enroll_age NULLS FIRST) AS rn FROM participants) WHERE rn = 1)
SELECT cohort, count(*) AS n_subjects, count_if(sex = 0) AS n_female, count_if(sex = 1) AS n_male,
  avg(CASE WHEN NOT isnan(enroll_age) THEN enroll_age END) AS mean_age
FROM f GROUP BY cohort
"""


def cohort_sex_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the subject table per (cohort, sex) combination that occurs."""
    return crosstab(_participants(spark, root), "cohort", "sex")


COHORT_SEX_CROSSTAB_SQL = "SELECT cohort, sex, count(*) AS n FROM participants GROUP BY cohort, sex"


def cognition_by_cohort_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Rows and mean cognition total per cohort at baseline (null cohort a group)."""
    cog = read_table(spark, root, "cognition_scores").where("event_id = 'BL' AND mcatot IS NOT NULL")
    cog = distinct_records(cog.select("rec_id", "patno", "mcatot"))
    joined = cog.join(subject_cohorts(spark, root), "patno", "left")
    out = joined.groupBy("cohort").agg(F.count(F.lit(1)).alias("n"), F.avg("mcatot").alias("mean_mcatot"))
    return out.orderBy(F.col("cohort").asc_nulls_last())


COGNITION_BY_COHORT_BASELINE_SQL = f"""
WITH s AS ({SUBJECT_COHORTS_SQL})
SELECT s.cohort, count(*) AS n, avg(mcatot) AS mean_mcatot
FROM (SELECT DISTINCT ON (rec_id) * FROM cognition_scores) c LEFT JOIN s ON c.patno = s.patno
WHERE c.event_id = 'BL' AND c.mcatot IS NOT NULL GROUP BY s.cohort ORDER BY s.cohort NULLS LAST
"""


def comorbidity_by_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Subjects per cohort, feature and highest finding of that feature."""
    mx = max_matrix(read_table(spark, root, "parkinsonism_features"), "patno", FEATURES)
    joined = mx.join(subject_cohorts(spark, root), "patno", "left")
    return joined.groupBy("cohort", "feature", "max_value").agg(F.count(F.lit(1)).alias("n_subjects"))


COMORBIDITY_BY_COHORT_SQL = f"""
WITH s AS ({SUBJECT_COHORTS_SQL}),
m AS ({" UNION ALL ".join(f"SELECT patno, '{c}' AS feature, coalesce(max({c}), 0) AS max_value FROM parkinsonism_features GROUP BY patno" for c in FEATURES)})
SELECT s.cohort, m.feature, m.max_value, count(*) AS n_subjects FROM m LEFT JOIN s ON m.patno = s.patno GROUP BY ALL
"""


def cognition_by_visit(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of the cognition total per visit: count, mean, sd, min, quartiles, max."""
    cog = read_table(spark, root, "cognition_scores").where("mcatot IS NOT NULL")
    cog = distinct_records(cog.select("rec_id", "event_id", "mcatot"))
    return A.describe_by(cog, "mcatot", ["event_id"])


COGNITION_BY_VISIT_SQL = """
SELECT event_id, count(mcatot) AS n, avg(mcatot) AS mean, stddev_samp(mcatot) AS sd, min(mcatot)::DOUBLE AS min,
  quantile_cont(mcatot, 0.25) AS q1, quantile_cont(mcatot, 0.5) AS median, quantile_cont(mcatot, 0.75) AS q3,
  max(mcatot)::DOUBLE AS max
FROM (SELECT DISTINCT ON (rec_id) * FROM cognition_scores) c WHERE mcatot IS NOT NULL GROUP BY event_id
"""


def ordered_cognition_visits(spark: SparkSession, root: str) -> DataFrame:
    """Cognition rows numbered by subject, then calendar visit order (unlisted last), then record."""
    cog = read_table(spark, root, "cognition_scores").select("patno", "event_id", "rec_id")
    return A.order_visits(cog).select("seq", "patno", "event_id", "rank", "rec_id")


ORDERED_COGNITION_VISITS_SQL = f"""
SELECT row_number() OVER (ORDER BY patno, rank NULLS LAST, rec_id) AS seq, patno, event_id, rank, rec_id
FROM (SELECT patno, event_id, {rank_sql('event_id')} AS rank, rec_id FROM cognition_scores) c
"""


def motor_visit_months(spark: SparkSession, root: str) -> DataFrame:
    """Months from baseline of each part 1 record's visit (null when unscheduled)."""
    return add_visit_months(read_table(spark, root, "updrs_part1")).select("rec_id", "event_id", "months")


MOTOR_VISIT_MONTHS_SQL = f"SELECT rec_id, event_id, {months_sql('event_id')} AS months FROM updrs_part1"


def cognition_with_features(spark: SparkSession, root: str) -> DataFrame:
    """Subject visits present in both the cognition and the parkinsonism forms, with both sets of columns."""
    cog = read_table(spark, root, "cognition_scores").select("patno", "event_id", F.col("rec_id").alias("rec_id_cog"), "mcatot")
    feat = read_table(spark, root, "parkinsonism_features").select(
        "patno", "event_id", F.col("rec_id").alias("rec_id_feat"), *FEATURES
    )
    return intersect_on(cog, feat, ["patno", "event_id"])


COGNITION_WITH_FEATURES_SQL = f"""
SELECT c.patno, c.event_id, c.rec_id AS rec_id_cog, c.mcatot, f.rec_id AS rec_id_feat, {', '.join('f.' + c for c in FEATURES)}
FROM cognition_scores c JOIN parkinsonism_features f ON c.patno = f.patno AND c.event_id = f.event_id
"""
