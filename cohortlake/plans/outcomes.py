"""Analyses over the whole course of the study: treatment in force at each visit, time until
treatment, change of the motor score, protein levels of two cohorts, and which data exist."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.calendar import months_from_baseline
from ..functions.clinical import ANTICHOLINERGIC_TERMS
from ..functions.dates import parse_month
from ..operators.clean import clean_ledd
from ..operators.columns import exclude_terms, name_token, strip_prefix
from ..sources.tables import FORM_TABLES, read_table
from .cohort import SUBJECT_COHORTS_SQL, subject_cohorts
from .medications import CLEAN_LEDD_MEDS_SQL, EXCLUDED_DRUG_ROWS_SQL
from .sqlrules import month_sql, months_sql
from .vitals import distinct_records

# Parts of the names of drugs that hold levodopa itself.
LEVODOPA_TERMS = ("levodopa", "sinemet", "madopar", "benseraz", "rytary", "duopa", "inbrija")
# Doses are added up as decimals, so that what is added at a start is gone after the stop.
DOSE = "decimal(38,12)"

PARKINSONS, HEALTHY = 1, 2


def _stack(parts) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def _calendar_month(name: str) -> Column:
    """Months since year 0 of a month date, for counting calendar months between two."""
    day = parse_month(name)
    return (F.year(day) * 12 + F.month(day)).cast("bigint")


def doses_in_force(visits: DataFrame, meds: DataFrame) -> DataFrame:
    """Add to each visit (patno, event_id, visit_date) what the medications (a cleaned log) in
    force on that date add up to: n_meds, n_undosed, levodopa_dose and ledd.

    A medication adds its doses on its start date and takes them back the day after its stop.
    These changes are summed up per subject and date first. The running sum that a visit reads
    thus runs over one row per date, never over pairs of records and visits.
    """
    known = lambda name: F.coalesce(F.col(name).try_cast(DOSE), F.lit(0).cast(DOSE))
    levodopa = F.coalesce(reduce(Column.__or__, [F.lower("ledtrt").contains(term) for term in LEVODOPA_TERMS]), F.lit(False))
    undosed = F.col("ledd_value").isNull() & F.col("ledd_factor").isNull()
    added = {
        "n_meds": F.lit(1).cast("bigint"), "n_undosed": undosed.cast("bigint"), "value": known("ledd_value"),
        "factor": known("ledd_factor"), "levodopa": F.when(levodopa, known("ledd_value")).otherwise(F.lit(0).cast(DOSE)),
    }
    records = meds.where("startdt IS NOT NULL AND (stopdt IS NULL OR stopdt >= startdt)").select(
        "patno", "startdt", "stopdt", *[value.alias(name) for name, value in added.items()])
    starts = records.select("patno", F.col("startdt").alias("day"), *added)
    stops = records.where("stopdt IS NOT NULL").select(
        "patno", F.date_add("stopdt", 1).alias("day"), *[(-F.col(name)).cast(records.schema[name].dataType).alias(name) for name in added])
    changes = starts.unionByName(stops).groupBy("patno", "day").agg(*[F.sum(name).alias(name) for name in added])
    asked = visits.select("patno", "event_id", F.col("visit_date").alias("day"), F.lit(True).alias("asked"))
    until_day = Window.partitionBy("patno").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    total = {name: F.coalesce(F.sum(name).over(until_day), F.lit(0)) for name in added}
    dose = total["levodopa"].cast("double")
    return _stack([changes, asked]).select(
        "patno", "event_id", F.col("day").alias("visit_date"), "asked", total["n_meds"].cast("bigint").alias("n_meds"),
        total["n_undosed"].cast("bigint").alias("n_undosed"), dose.alias("levodopa_dose"),
        (total["value"].cast("double") + dose * total["factor"].cast("double")).alias("ledd"),
    ).where("asked").drop("asked")


def ledd_at_visit(spark: SparkSession, root: str) -> DataFrame:
    """Levodopa-equivalent daily dose in force at each motor visit with a readable date."""
    visits = read_table(spark, root, "updrs_part1").where("event_id IS NOT NULL").groupBy("patno", "event_id").agg(
        F.min(parse_month("infodt")).alias("visit_date"))
    return doses_in_force(visits.where("visit_date IS NOT NULL"), clean_ledd(read_table(spark, root, "ledd_meds")))


LEDD_AT_VISIT_SQL = f"""
WITH v AS (SELECT patno, event_id, min({month_sql('infodt')}) AS visit_date FROM updrs_part1
           WHERE event_id IS NOT NULL GROUP BY ALL HAVING min({month_sql('infodt')}) IS NOT NULL),
m AS (SELECT *, coalesce({" OR ".join(f"contains(lower(ledtrt), '{term}')" for term in LEVODOPA_TERMS)}, false) AS levodopa
      FROM ({CLEAN_LEDD_MEDS_SQL})),
s AS (SELECT v.patno, v.event_id, v.visit_date, count(m.patno) AS n_meds,
        count(m.patno) FILTER (WHERE ledd_value IS NULL AND ledd_factor IS NULL) AS n_undosed,
        coalesce(sum(ledd_value) FILTER (WHERE levodopa), 0) AS levodopa_dose,
        coalesce(sum(ledd_value), 0) AS own, coalesce(sum(ledd_factor), 0) AS factors
      FROM v LEFT JOIN m ON v.patno = m.patno AND startdt <= visit_date AND (stopdt IS NULL OR stopdt >= visit_date)
      GROUP BY ALL)
SELECT patno, event_id, visit_date, n_meds, n_undosed, levodopa_dose, own + levodopa_dose * factors AS ledd FROM s
"""


def survival_table(times: DataFrame, group: str) -> DataFrame:
    """Kaplan-Meier estimate per ``group`` from one row per subject with ``months`` and ``event``
    (false: left without one). A row for each time at which one ends; the running sums go over
    these times, not over subjects."""
    ended = times.groupBy(group, "months").agg(
        F.count_if("event").alias("events"), F.count_if(~F.col("event")).alias("censored"))
    later = Window.partitionBy(group).orderBy(F.desc("months"))
    earlier = Window.partitionBy(group).orderBy("months")
    at_risk = ended.withColumn("at_risk", F.sum(F.col("events") + F.col("censored")).over(later))
    survival = F.product(1 - F.col("events") / F.col("at_risk")).over(earlier)
    return at_risk.select(group, "months", "at_risk", "events", "censored", survival.alias("survival"))


def treatment_free_survival(spark: SparkSession, root: str) -> DataFrame:
    """Share of each cohort without dopaminergic treatment by months since enrolment."""
    meds = exclude_terms(read_table(spark, root, "ledd_meds"), "ledtrt", ANTICHOLINERGIC_TERMS)
    parts = [
        read_table(spark, root, "participants").select("patno", "cohort", _calendar_month("enroll_date").alias("enrolled"), F.lit(True).alias("known")),
        meds.select("patno", _calendar_month("startdt").alias("treated")),
        *[read_table(spark, root, table).select("patno", _calendar_month("infodt").alias("seen")) for table in FORM_TABLES],
    ]
    subjects = _stack(parts).groupBy("patno").agg(
        F.max("known").alias("known"), F.min("cohort").alias("low"), F.max("cohort").alias("high"),
        F.min("enrolled").alias("enrolled"), F.min("treated").alias("treated"), F.max("seen").alias("seen"))
    times = subjects.where("known").select(
        F.when(F.col("low") == F.col("high"), F.col("low")).alias("cohort"),
        (F.coalesce("treated", "seen") - F.col("enrolled")).alias("months"), F.col("treated").isNotNull().alias("event"))
    return survival_table(times.where("months >= 1"), "cohort")


TREATMENT_FREE_SURVIVAL_SQL = f"""
WITH e AS (SELECT patno, min({month_sql('enroll_date')}) AS enrolled FROM participants GROUP BY patno),
t AS (SELECT patno, min({month_sql('startdt')}) AS treated FROM ledd_meds
      WHERE rec_id IN (SELECT rec_id FROM ({EXCLUDED_DRUG_ROWS_SQL})) GROUP BY patno),
l AS (SELECT patno, max({month_sql('infodt')}) AS seen FROM (
      {" UNION ALL ".join(f"SELECT patno, infodt FROM {table}" for table in FORM_TABLES)}) GROUP BY patno),
c AS ({SUBJECT_COHORTS_SQL}),
s AS (SELECT cohort, datediff('month', enrolled, coalesce(treated, seen)) AS months, treated IS NOT NULL AS event
      FROM e JOIN c USING (patno) LEFT JOIN t USING (patno) LEFT JOIN l USING (patno)),
g AS (SELECT cohort, months, count_if(event) AS events, count_if(NOT event) AS censored FROM s WHERE months >= 1 GROUP BY ALL),
r AS (SELECT *, sum(events + censored) OVER (PARTITION BY cohort ORDER BY months DESC) AS at_risk FROM g)
SELECT a.cohort, a.months, a.at_risk::BIGINT AS at_risk, a.events::BIGINT AS events, a.censored::BIGINT AS censored,
  product(1 - b.events / b.at_risk) AS survival
FROM r a JOIN r b ON a.cohort IS NOT DISTINCT FROM b.cohort AND b.months <= a.months GROUP BY ALL
"""


def motor_progression(spark: SparkSession, root: str) -> DataFrame:
    """Yearly change of each subject's part 2 motor total: the slope of the least-squares line
    through all scheduled visits, for subjects seen in three different months at least.

    The line follows from five sums, all of whole numbers, which tasks add up independently."""
    records = distinct_records(read_table(spark, root, "updrs_part2").where("np2ptot IS NOT NULL").select(
        "rec_id", "patno", months_from_baseline("event_id").alias("x"), F.col("np2ptot").cast("bigint").alias("y")))
    x, y = F.col("x"), F.col("y")
    sums = records.where("x IS NOT NULL").groupBy("patno").agg(
        F.count("*").alias("n_points"), F.min(x).alias("first_month"), F.max(x).alias("last_month"),
        F.size(F.collect_set(x)).alias("n_months"), F.sum(x).alias("sx"), F.sum(y).alias("sy"),
        F.sum(x * x).alias("sxx"), F.sum(x * y).alias("sxy"))
    slope = F.expr("12 * (n_points * sxy - sx * sy) / (n_points * sxx - sx * sx)")
    return sums.where("n_months >= 3").join(subject_cohorts(spark, root), "patno", "left").select(
        "patno", "cohort", "n_points", "first_month", "last_month", F.round(slope, 6).alias("slope_per_year"))


MOTOR_PROGRESSION_SQL = f"""
WITH p AS (SELECT patno, {months_sql('event_id')} AS x, np2ptot AS y FROM (SELECT DISTINCT ON (rec_id) * FROM updrs_part2)
           WHERE np2ptot IS NOT NULL)
SELECT p.patno, any_value(c.cohort) AS cohort, count(*) AS n_points, min(x) AS first_month, max(x) AS last_month,
  round(regr_slope(y, x / 12), 6) AS slope_per_year
FROM p LEFT JOIN ({SUBJECT_COHORTS_SQL}) c ON p.patno = c.patno
WHERE x IS NOT NULL GROUP BY p.patno HAVING count(DISTINCT x) >= 3
"""


def protein_cohort_difference(spark: SparkSession, root: str, visit: str = "BL") -> DataFrame:
    """Each protein's level in the Parkinson's and the healthy cohort at one visit, with Welch's
    statistic. Repeated measurements are averaged per subject first, so they count once."""
    protein = ["projectid", "tissue", "uniprot", "assay"]
    rows = read_table(spark, root, "npx_results").where((F.col("event_id") == visit) & F.col("npx").isNotNull() & ~F.isnan("npx"))
    levels = rows.select(
        strip_prefix("patno", "SUBJ-").alias("patno"), "projectid", name_token("src_file", 4).alias("tissue"), "uniprot", "assay", "npx",
    ).groupBy("patno", *protein).agg(F.avg("npx").alias("level"))
    compared = levels.join(subject_cohorts(spark, root).where(F.col("cohort").isin(PARKINSONS, HEALTHY)), "patno")
    of = lambda cohort: F.when(F.col("cohort") == cohort, F.col("level"))
    stats = compared.groupBy(*protein).agg(*[
        measure(of(cohort)).alias(f"{name}_{label}") for label, cohort in (("pd", PARKINSONS), ("hc", HEALTHY))
        for name, measure in (("n", F.count), ("mean", F.avg), ("var", F.var_samp))])
    error = F.expr("sqrt(var_pd / n_pd + var_hc / n_hc)")
    difference = F.col("mean_pd") - F.col("mean_hc")
    return stats.where("n_pd >= 2 AND n_hc >= 2").select(
        *protein, "n_pd", "n_hc", "mean_pd", "mean_hc", difference.alias("difference"),
        F.when(error > 0, difference / F.nullif(error, F.lit(0.0))).alias("t"))


PROTEIN_COHORT_DIFFERENCE_SQL = f"""
WITH l AS (SELECT CASE WHEN starts_with(patno, 'SUBJ-') THEN substr(patno, 6) ELSE patno END AS patno, projectid,
             string_split(src_file, '_')[4] AS tissue, uniprot, assay, avg(npx) AS level
           FROM npx_results WHERE event_id = 'BL' AND NOT isnan(npx) GROUP BY ALL),
s AS (SELECT projectid, tissue, uniprot, assay, count(*) FILTER (WHERE cohort = 1) AS n_pd, count(*) FILTER (WHERE cohort = 2) AS n_hc,
        avg(level) FILTER (WHERE cohort = 1) AS mean_pd, avg(level) FILTER (WHERE cohort = 2) AS mean_hc,
        var_samp(level) FILTER (WHERE cohort = 1) AS var_pd, var_samp(level) FILTER (WHERE cohort = 2) AS var_hc
      FROM l JOIN ({SUBJECT_COHORTS_SQL}) c ON l.patno = c.patno GROUP BY ALL)
SELECT projectid, tissue, uniprot, assay, n_pd, n_hc, mean_pd, mean_hc, mean_pd - mean_hc AS difference,
  (mean_pd - mean_hc) / nullif(sqrt(var_pd / n_pd + var_hc / n_hc), 0) AS t
FROM s WHERE n_pd >= 2 AND n_hc >= 2
"""

# Kinds of data and the tables that hold them.
DATA_KINDS = {
    "motor": ("updrs_part1", "updrs_part2"), "cognition": ("cognition_scores",), "vitals": ("vital_signs",),
    "features": ("parkinsonism_features",), "lab": ("assay_results",), "protein": ("npx_results",),
}
VISIT_COLUMNS = {"assay_results": "clinical_event"}


def visit_data_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per visit, the subjects with each kind of data, with any, and with all of them.

    Every row stands for one bit. Bits are combined per subject and visit, so all counts come
    from one pass whatever the number of kinds."""
    parts = [
        read_table(spark, root, table).select(
            strip_prefix("patno", "SUBJ-").alias("patno"), F.col(VISIT_COLUMNS.get(table, "event_id")).alias("event_id"),
            F.lit(1 << place).alias("kind"))
        for place, tables in enumerate(DATA_KINDS.values()) for table in tables]
    visits = _stack(parts).where("event_id IS NOT NULL").groupBy("event_id", "patno").agg(F.bit_or("kind").alias("kinds"))
    has = lambda bits: F.count_if(F.col("kinds").bitwiseAND(bits) == bits)
    return visits.groupBy("event_id").agg(
        F.count("*").alias("n_subjects"), *[has(1 << place).alias(f"n_{kind}") for place, kind in enumerate(DATA_KINDS)],
        has((1 << len(DATA_KINDS)) - 1).alias("n_complete"))


def _coverage_sql() -> str:
    rows = " UNION ".join(
        f"SELECT '{kind}' AS kind, CASE WHEN starts_with(patno, 'SUBJ-') THEN substr(patno, 6) ELSE patno END AS patno, "
        f"{VISIT_COLUMNS.get(table, 'event_id')} AS event_id FROM {table}" for kind, tables in DATA_KINDS.items() for table in tables)
    counts = ", ".join(f"count(DISTINCT patno) FILTER (WHERE kind = '{kind}') AS n_{kind}" for kind in DATA_KINDS)
    return f"""
WITH r AS ({rows}), n AS (SELECT event_id, patno, count(DISTINCT kind) AS kinds FROM r GROUP BY ALL),
a AS (SELECT event_id, count_if(kinds = {len(DATA_KINDS)}) AS n_complete FROM n GROUP BY event_id)
SELECT r.event_id, count(DISTINCT patno) AS n_subjects, {counts}, any_value(n_complete) AS n_complete
FROM r JOIN a ON r.event_id = a.event_id GROUP BY r.event_id
"""


VISIT_DATA_COVERAGE_SQL = _coverage_sql()
