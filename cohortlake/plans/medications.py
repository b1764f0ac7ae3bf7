"""Medication-log jobs: the dopaminergic log (exclusions, month dates,
levodopa-equivalent doses) and the concomitant log (indication codes from
free text), with the cohort questions asked of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.clinical import ANTICHOLINERGIC_TERMS
from ..functions.dates import parse_month
from ..functions.text import strip_ws
from ..operators import analysis as A
from ..operators.clean import (
    apply_code_map,
    build_code_map,
    clean_ledd,
    parse_month_dates,
    uncoded_texts,
    with_dose_rule,
)
from ..operators.columns import exclude_terms, select_subjects
from ..operators.reshape import presence_matrix
from ..sources.tables import read_table, save_table
from .sqlrules import month_sql, rule_factor_sql, rule_sql, rule_value_sql, strip_sql

DATES = ("startdt", "stopdt")


def _ledd(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ledd_meds")


def _conmeds(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "concomitant_meds")


# --- dopaminergic log ------------------------------------------------------------------------


def excluded_drug_rows(spark: SparkSession, root: str, terms=ANTICHOLINERGIC_TERMS) -> DataFrame:
    """Rows of the dopaminergic log kept after dropping drugs whose name contains a term."""
    return exclude_terms(_ledd(spark, root), "ledtrt", terms).select("rec_id", "ledtrt")


def _excluded_sql(terms=ANTICHOLINERGIC_TERMS) -> str:
    return "(" + " OR ".join(f"contains(lower(ledtrt), '{t}')" for t in terms) + ")"


EXCLUDED_DRUG_ROWS_SQL = f"SELECT rec_id, ledtrt FROM ledd_meds WHERE NOT coalesce({_excluded_sql()}, false)"


def ledd_month_dates(spark: SparkSession, root: str) -> DataFrame:
    """Start and stop month of every log row as the first day of the month."""
    return parse_month_dates(_ledd(spark, root), DATES).select("rec_id", *DATES)


LEDD_MONTH_DATES_SQL = f"SELECT rec_id, {month_sql('startdt')} AS startdt, {month_sql('stopdt')} AS stopdt FROM ledd_meds"


def ledd_durations(spark: SparkSession, root: str) -> DataFrame:
    """Months from start to stop of every log row (days / 30.44)."""
    d = parse_month_dates(_ledd(spark, root), DATES)
    return d.select("rec_id", A.months_between_dates("startdt", "stopdt").alias("months"))


LEDD_DURATIONS_SQL = f"SELECT rec_id, ({month_sql('stopdt')} - {month_sql('startdt')}) / 30.44 AS months FROM ledd_meds"


def clean_ledd_meds(spark: SparkSession, root: str) -> DataFrame:
    """Dopaminergic log without anticholinergics, with parsed dates and the
    levodopa-equivalent daily dose (recorded, or from the ordered name rules)."""
    out = clean_ledd(_ledd(spark, root))
    return out.select(
        "rec_id", "patno", "event_id", "ledtrt", *DATES, "ledd", "ledd_value", "ledd_factor", "rule"
    )


_NUM = r"'^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$'"
_LD = r"'^\s*LD\s*x\s*([0-9]*\.?[0-9]+)\s*$'"

CLEAN_LEDD_MEDS_SQL = f"""
WITH k AS (SELECT *, {rule_sql()} AS r FROM ledd_meds WHERE NOT coalesce({_excluded_sql()}, false))
SELECT rec_id, patno, event_id, ledtrt, {month_sql('startdt')} AS startdt, {month_sql('stopdt')} AS stopdt, ledd,
  CASE WHEN ledd IS NOT NULL THEN (CASE WHEN regexp_matches(ledd, {_NUM}) THEN TRY_CAST(trim(ledd) AS DOUBLE) END)
       ELSE {rule_value_sql('r')} END AS ledd_value,
  CASE WHEN ledd IS NOT NULL THEN TRY_CAST(nullif(regexp_extract(ledd, {_LD}, 1), '') AS DOUBLE)
       ELSE {rule_factor_sql('r')} END AS ledd_factor,
  CASE WHEN ledd IS NULL THEN r END AS rule
FROM k
"""


def ledd_dose_rules(spark: SparkSession, root: str) -> DataFrame:
    """The dose the ordered name rules give for each kept row without a recorded dose."""
    kept = exclude_terms(_ledd(spark, root), "ledtrt", ANTICHOLINERGIC_TERMS).where(F.col("ledd").isNull())
    return with_dose_rule(kept).select("rec_id", "rule", "ledd_value", "ledd_factor")


LEDD_DOSE_RULES_SQL = f"""
WITH k AS (SELECT *, {rule_sql()} AS r FROM ledd_meds WHERE ledd IS NULL AND NOT coalesce({_excluded_sql()}, false))
SELECT rec_id, r AS rule, {rule_value_sql('r')} AS ledd_value, {rule_factor_sql('r')} AS ledd_factor FROM k
"""


def time_to_first_dopaminergic(spark: SparkSession, root: str) -> DataFrame:
    """Months from enrolment to each subject's earliest dopaminergic start
    (excluded drugs left out); negative when treatment came first."""
    starts = exclude_terms(_ledd(spark, root), "ledtrt", ANTICHOLINERGIC_TERMS)
    first = starts.groupBy("patno").agg(F.min(parse_month("startdt")).alias("first_start")).where(
        F.col("first_start").isNotNull()
    )
    enrol = read_table(spark, root, "participants").groupBy("patno").agg(F.min(parse_month("enroll_date")).alias("enroll"))
    out = first.join(enrol, "patno", "left")
    return out.select("patno", "first_start", A.months_between_dates("enroll", "first_start").alias("months"))


TIME_TO_FIRST_DOPAMINERGIC_SQL = f"""
WITH f AS (SELECT patno, min({month_sql('startdt')}) AS first_start FROM ledd_meds
           WHERE NOT coalesce({_excluded_sql()}, false) GROUP BY patno),
e AS (SELECT patno, min({month_sql('enroll_date')}) AS enroll FROM participants GROUP BY patno)
SELECT f.patno, f.first_start, (f.first_start - e.enroll) / 30.44 AS months
FROM f LEFT JOIN e ON f.patno = e.patno WHERE f.first_start IS NOT NULL
"""


# --- concomitant log -------------------------------------------------------------------------


def build_indication_map(spark: SparkSession, root: str) -> DataFrame:
    """Indication code and deciding tier of each distinct uncoded indication text."""
    texts = uncoded_texts(_conmeds(spark, root))
    return build_code_map(texts, read_table(spark, root, "indication_codes"), read_table(spark, root, "indication_lexicon"))


def saved_indication_map(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """:func:`build_indication_map`, saved as a table (the code book the
    concomitant-log cleaner reads) and read back."""
    return save_table(build_indication_map(spark, root), "indication-map", out)


def _norm(x: str) -> str:
    return f"lower({strip_sql(x)})"


BUILD_INDICATION_MAP_SQL = f"""
WITH t AS (SELECT DISTINCT {_norm('cmindc_text')} AS text FROM concomitant_meds
           WHERE cmindc IS NULL AND cmindc_text IS NOT NULL AND {_norm('cmindc_text')} <> ''),
lex AS (SELECT CASE WHEN tier = 'fragment' THEN lower(term) ELSE {_norm('term')} END AS term, code, tier FROM indication_lexicon),
t1 AS (SELECT t.text, min(code) AS code FROM t JOIN lex ON lex.tier = 'exact' AND t.text = lex.term GROUP BY t.text),
t2 AS (SELECT t.text, CAST(min(CAST(c.code AS VARCHAR)) AS BIGINT) AS code FROM t JOIN indication_codes c
       ON lower(c.label) <> 'other' AND contains(lower(c.label), t.text) GROUP BY t.text),
t3 AS (SELECT t.text, max(code) AS code FROM t JOIN lex ON lex.tier = 'synonym' AND t.text = lex.term GROUP BY t.text),
t4 AS (SELECT t.text, min(code) AS code FROM t JOIN lex ON lex.tier = 'fragment' AND contains(t.text, lex.term) GROUP BY t.text)
SELECT t.text,
  coalesce(t1.code, t2.code, t3.code, t4.code, 25)::BIGINT AS code,
  (CASE WHEN t1.code IS NOT NULL THEN 1 WHEN t2.code IS NOT NULL THEN 2 WHEN t3.code IS NOT NULL THEN 3
        WHEN t4.code IS NOT NULL THEN 4 ELSE 5 END)::BIGINT AS tier
FROM t LEFT JOIN t1 USING (text) LEFT JOIN t2 USING (text) LEFT JOIN t3 USING (text) LEFT JOIN t4 USING (text)
"""


def clean_concomitant_meds(spark: SparkSession, root: str, code_map: DataFrame | None = None) -> DataFrame:
    """Concomitant log with parsed dates, indication codes filled from text (or,
    without text, from the drug name) and the text rewritten as the code's label.

    ``code_map`` is a saved code book (:func:`saved_indication_map`); when
    absent it is built from the same log and saved first.
    """
    meds = _conmeds(spark, root)
    codes = read_table(spark, root, "indication_codes")
    if code_map is None:
        code_map = saved_indication_map(spark, root)
    out = apply_code_map(parse_month_dates(meds, DATES), code_map, codes)
    return out.select("rec_id", "patno", "event_id", "cmtrt", *DATES, "cmindc", "cmindc_text")


CLEAN_CONCOMITANT_MEDS_SQL = f"""
WITH m AS ({BUILD_INDICATION_MAP_SQL}),
f AS (SELECT c.*, coalesce(c.cmindc,
        CASE WHEN c.cmindc_text IS NULL OR regexp_matches(c.cmindc_text, '^\\s*$') THEN
          (CASE c.cmtrt WHEN 'ASPIRIN' THEN 17 WHEN 'GINKOBIL' THEN 22 WHEN 'HUMULIN NPH' THEN 11 ELSE 25 END) END,
        m.code)::BIGINT AS code
      FROM concomitant_meds c LEFT JOIN m ON c.cmindc IS NULL AND {_norm('c.cmindc_text')} = m.text)
SELECT rec_id, patno, event_id, cmtrt, {month_sql('startdt')} AS startdt, {month_sql('stopdt')} AS stopdt,
  f.code AS cmindc, coalesce(l.label, 'UNKNOWN') AS cmindc_text
FROM f LEFT JOIN indication_codes l ON f.code = l.code
"""


def indication_label_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct subjects per indication label after cleaning."""
    c = clean_concomitant_meds(spark, root)
    out = c.groupBy(F.col("cmindc_text").alias("label")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("patno").alias("n_subjects")
    )
    return out.orderBy(F.col("n_rows").desc(), F.col("label"))


INDICATION_LABEL_COUNTS_SQL = f"""
SELECT cmindc_text AS label, count(*) AS n_rows, count(DISTINCT patno) AS n_subjects
FROM ({CLEAN_CONCOMITANT_MEDS_SQL}) c GROUP BY 1 ORDER BY n_rows DESC, label
"""


def indication_matches(term: str):
    return F.coalesce(F.lower(F.col("cmindc_text")).contains(term.lower()), F.lit(False))


def subjects_with_indication(spark: SparkSession, root: str, term: str = "pain") -> DataFrame:
    """Subjects with a medication row whose indication text contains ``term`` (any case)."""
    return select_subjects(_conmeds(spark, root), "patno", indication_matches(term))


SUBJECTS_WITH_INDICATION_SQL = """
SELECT patno, count(*) AS n_rows FROM concomitant_meds WHERE contains(lower(cmindc_text), 'pain') GROUP BY patno
"""


def subject_prevalence(spark: SparkSession, root: str, term: str = "hypertension") -> DataFrame:
    """Share of all participants with a medication row whose indication contains ``term``."""
    meds = _conmeds(spark, root).where(indication_matches(term))
    return A.prevalence_of_subjects(meds, read_table(spark, root, "participants"), "patno")


SUBJECT_PREVALENCE_SQL = """
WITH m AS (SELECT count(DISTINCT patno) AS n_match FROM concomitant_meds WHERE contains(lower(cmindc_text), 'hypertension')),
a AS (SELECT count(DISTINCT patno) AS n_all FROM participants)
SELECT n_match, n_all, CASE WHEN n_all = 0 THEN NULL ELSE n_match / n_all END AS share FROM m, a
"""


def drug_category():
    """Medication name stripped of outer white space and upper-cased."""
    return F.upper(strip_ws("cmtrt"))


def drug_presence_matrix(spark: SparkSession, root: str) -> DataFrame:
    """For every subject of the log and every medication name: 1 if ever taken, else 0."""
    return presence_matrix(_conmeds(spark, root), "patno", drug_category())


DRUG_PRESENCE_MATRIX_SQL = f"""
WITH c AS (SELECT patno, upper({strip_sql('cmtrt')}) AS category FROM concomitant_meds),
s AS (SELECT DISTINCT patno FROM concomitant_meds),
k AS (SELECT DISTINCT category FROM c WHERE category IS NOT NULL),
p AS (SELECT DISTINCT patno, category FROM c WHERE category IS NOT NULL)
SELECT s.patno, k.category, (p.patno IS NOT NULL)::BIGINT AS present
FROM s CROSS JOIN k LEFT JOIN p ON s.patno = p.patno AND k.category = p.category
"""


def drug_subject_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct subjects ever recorded on each medication name."""
    c = _conmeds(spark, root).select("patno", drug_category().alias("category")).where(F.col("category").isNotNull())
    return c.groupBy("category").agg(F.count_distinct("patno").alias("n_subjects"))


DRUG_SUBJECT_COUNTS_SQL = f"""
SELECT upper({strip_sql('cmtrt')}) AS category, count(DISTINCT patno) AS n_subjects FROM concomitant_meds
WHERE cmtrt IS NOT NULL GROUP BY 1
"""


def drug_top_values(spark: SparkSession, root: str, k: int | None = None) -> DataFrame:
    """Medication names by number of rows, most frequent first, with rank."""
    return A.top_values(_conmeds(spark, root), "cmtrt", k)


DRUG_TOP_VALUES_SQL = """
SELECT cmtrt AS value, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, cmtrt) AS rank
FROM concomitant_meds WHERE cmtrt IS NOT NULL GROUP BY cmtrt
"""
