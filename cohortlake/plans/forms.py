"""Visit-form jobs: reconciling the subject table and the assessment forms to one
row per key, keeping conflicting values visible as '|'-joined text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.reconcile import consolidate, merge_forms, merge_distinct
from ..operators.columns import first_numeric, namespaced_names, resolve_suffixed, sanitized_names
from ..operators.merge import join_suffixed, merge_suffixed, union_parts
from ..sources.tables import DOUBLE_COLUMNS, TABLE_COLUMNS, read_table, save_table
from .sqltext import pairwise, sorted_set, sorted_set_columns, text_of

SUBJECT = "patno"
VISIT = "event_id"
KEYS = (SUBJECT, VISIT)

PARTICIPANT_COLUMNS = [
    "cohort", "cohort_definition", "sex", "enroll_date", "enroll_age",
    "enroll_status", "status_date", "orig_entry", "last_update",
]
PART1_ITEMS = ["np1cog", "np1hall", "np1dprs", "np1anxs", "np1apat", "np1dds", "np1rtot"]
PART2_ITEMS = [
    "np2spch", "np2salv", "np2swal", "np2eat", "np2dres", "np2hygn", "np2hwrt",
    "np2hobb", "np2turn", "np2trmr", "np2rise", "np2walk", "np2frez", "np2ptot",
]
MOTOR_SHARED = ["rec_id", "pag_name", "infodt", "nupsourc", "orig_entry", "last_update"]
COGNITION_COLUMNS = [
    "rec_id", "pag_name", "infodt", "mcaalttm", "mcacube", "mcaclckc", "mcaclckn", "mcaclckh",
    "mcaabstr", "mcadate", "mcavfnum", "mcatot", "orig_entry", "last_update",
]


def subject_characteristics(spark: SparkSession, root: str) -> DataFrame:
    """The subject table reconciled to one row per participant; a subject listed
    twice with different values keeps both, e.g. 'Enrolled|Withdrew'."""
    return consolidate(read_table(spark, root, "participants", declared=True), [SUBJECT])


def saved_subject_characteristics(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """:func:`subject_characteristics`, written as a table and read back."""
    return save_table(subject_characteristics(spark, root), "subject-characteristics", out)


SUBJECT_CHARACTERISTICS_SQL = f"""
SELECT patno,
  {sorted_set_columns(PARTICIPANT_COLUMNS, doubles=("enroll_age",))}
FROM participants
GROUP BY patno
"""


def motor_assessments(spark: SparkSession, root: str) -> DataFrame:
    """The two motor rating forms merged to one row per subject visit: shared columns
    folded pairwise per joined record, then every column reconciled per key."""
    return merge_forms([read_table(spark, root, "updrs_part1"), read_table(spark, root, "updrs_part2")], KEYS)


def saved_motor_assessments(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """:func:`motor_assessments`, written as a table and read back."""
    return save_table(motor_assessments(spark, root), "motor-assessments", out)


def _joined_forms_sql() -> str:
    shared = ",\n    ".join(
        pairwise(text_of(f"l.{c}"), text_of(f"r.{c}")) + f" AS {c}" for c in MOTOR_SHARED
    )
    items = ",\n    ".join([f"l.{c}" for c in PART1_ITEMS] + [f"r.{c}" for c in PART2_ITEMS])
    return f"""
  SELECT coalesce(l.patno, r.patno) AS patno,
    CASE WHEN l.patno IS NOT NULL THEN l.event_id ELSE r.event_id END AS event_id,
    {shared},
    {items}
  FROM updrs_part1 l FULL OUTER JOIN updrs_part2 r
    ON l.patno = r.patno AND l.event_id IS NOT DISTINCT FROM r.event_id"""


MOTOR_ASSESSMENTS_SQL = f"""
SELECT patno, event_id,
  {sorted_set_columns(MOTOR_SHARED + PART1_ITEMS + PART2_ITEMS)}
FROM ({_joined_forms_sql()}
) j
GROUP BY patno, event_id
"""


def non_motor_assessments(spark: SparkSession, root: str) -> DataFrame:
    """The cognition form reconciled to one row per subject visit."""
    return consolidate(read_table(spark, root, "cognition_scores"), KEYS)


def saved_non_motor_assessments(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """:func:`non_motor_assessments`, written as a table and read back."""
    return save_table(non_motor_assessments(spark, root), "non-motor-assessments", out)


NON_MOTOR_ASSESSMENTS_SQL = f"""
SELECT patno, event_id,
  {sorted_set_columns(COGNITION_COLUMNS)}
FROM cognition_scores
GROUP BY patno, event_id
"""


# --- stacking and joining the motor forms -------------------------------------------------


FORM_ORDER = ("updrs_part1", "updrs_part2", "cognition_scores", "vital_signs", "parkinsonism_features")


def stacked_motor_forms(spark: SparkSession, root: str) -> DataFrame:
    """Both motor forms stacked by column name, tagged with their table name."""
    names = ["updrs_part1", "updrs_part2"]
    return union_parts([read_table(spark, root, n) for n in names], tag="source", tags=names)


def _union_sql() -> str:
    p1 = ["rec_id", "patno", "event_id", "pag_name", "infodt", "nupsourc", *PART1_ITEMS[:-1], "orig_entry", "last_update", "np1rtot"]
    p2_only = PART2_ITEMS
    left = ", ".join(p1 + [f"CAST(NULL AS BIGINT) AS {c}" for c in p2_only])
    right = ", ".join([c if c not in PART1_ITEMS else f"CAST(NULL AS BIGINT) AS {c}" for c in p1] + p2_only)
    return f"SELECT 'updrs_part1' AS source, {left} FROM updrs_part1 UNION ALL SELECT 'updrs_part2' AS source, {right} FROM updrs_part2"


STACKED_MOTOR_FORMS_SQL = _union_sql()


def suffixed_form_chain(spark: SparkSession, root: str) -> DataFrame:
    """Full outer join chain of both motor forms and the cognition form; colliding
    columns keep every copy as ``name_<table index>``."""
    tables = [read_table(spark, root, n) for n in ("updrs_part1", "updrs_part2", "cognition_scores")]
    joined = merge_suffixed(tables, KEYS)
    return joined.select("patno", "event_id", "rec_id_0", "rec_id_1", "rec_id_2", "nupsourc_0", "nupsourc_1")


SUFFIXED_FORM_CHAIN_SQL = """
WITH a AS (
  SELECT coalesce(l.patno, r.patno) AS patno,
    CASE WHEN l.patno IS NOT NULL THEN l.event_id ELSE r.event_id END AS event_id,
    l.rec_id AS rec_id_0, r.rec_id AS rec_id_1, l.nupsourc AS nupsourc_0, r.nupsourc AS nupsourc_1
  FROM updrs_part1 l FULL OUTER JOIN updrs_part2 r
    ON l.patno = r.patno AND l.event_id IS NOT DISTINCT FROM r.event_id)
SELECT coalesce(a.patno, c.patno) AS patno,
  CASE WHEN a.patno IS NOT NULL THEN a.event_id ELSE c.event_id END AS event_id,
  rec_id_0, rec_id_1, c.rec_id AS rec_id_2, nupsourc_0, nupsourc_1
FROM a FULL OUTER JOIN cognition_scores c
  ON a.patno = c.patno AND a.event_id IS NOT DISTINCT FROM c.event_id
"""


def _motor_join(spark: SparkSession, root: str) -> DataFrame:
    return join_suffixed(read_table(spark, root, "updrs_part1"), read_table(spark, root, "updrs_part2"), KEYS)


def folded_motor_columns(spark: SparkSession, root: str) -> DataFrame:
    """Joined motor forms with the suffixed copies of nupsourc and infodt folded
    by the pairwise rule, one row per joined row."""
    folded = resolve_suffixed(_motor_join(spark, root), bases=["nupsourc", "infodt"])
    return folded.select("patno", "event_id", "rec_id_x", "rec_id_y", "nupsourc", "infodt")


FOLDED_MOTOR_COLUMNS_SQL = f"""
SELECT coalesce(l.patno, r.patno) AS patno,
  CASE WHEN l.patno IS NOT NULL THEN l.event_id ELSE r.event_id END AS event_id,
  l.rec_id AS rec_id_x, r.rec_id AS rec_id_y,
  {pairwise(text_of('l.nupsourc'), text_of('r.nupsourc'))} AS nupsourc,
  {pairwise(text_of('l.infodt'), text_of('r.infodt'))} AS infodt
FROM updrs_part1 l FULL OUTER JOIN updrs_part2 r
  ON l.patno = r.patno AND l.event_id IS NOT DISTINCT FROM r.event_id
"""


def suffix_renames(spark: SparkSession, root: str) -> DataFrame:
    """Names the joined motor forms' leftover ``_x``/``_y`` columns get: position,
    old name, new name (derived from the joined table's schema)."""
    joined = _motor_join(spark, root)
    old = joined.columns
    new = sanitized_names(old)
    rows = [(i, o, n) for i, (o, n) in enumerate(zip(old, new))]
    return spark.createDataFrame(rows, "position bigint, old_name string, new_name string")


def namespace_renames(spark: SparkSession, root: str, prefix: str = "updrs_part2") -> DataFrame:
    """New names for the columns of the part 2 form: all prefixed, or only those
    that collide with the part 1 form. Keys are never renamed."""
    p1 = read_table(spark, root, "updrs_part1").columns
    p2 = read_table(spark, root, "updrs_part2").columns
    rows = []
    for mode, clash in (("all", None), ("colliding", p1)):
        for old, new in zip(p2, namespaced_names(p2, prefix, KEYS, clash)):
            rows.append((mode, old, new))
    return spark.createDataFrame(rows, "mode string, column string, new_name string")


NAMESPACE_RENAMES_SQL = """
WITH p2 AS (SELECT column_name AS c FROM (DESCRIBE updrs_part2)),
p1 AS (SELECT column_name AS c FROM (DESCRIBE updrs_part1))
SELECT 'all' AS mode, c AS "column",
  CASE WHEN c IN ('patno', 'event_id') THEN c ELSE 'updrs_part2_' || c END AS new_name FROM p2
UNION ALL
SELECT 'colliding', c,
  CASE WHEN c NOT IN ('patno', 'event_id') AND c IN (SELECT c FROM p1) THEN 'updrs_part2_' || c ELSE c END FROM p2
"""


def motor_first_numbers(spark: SparkSession, root: str) -> DataFrame:
    """First number of the reconciled nupsourc and np1rtot cells of each subject visit."""
    return first_numeric(motor_assessments(spark, root), KEYS, ["nupsourc", "np1rtot"])


_NUM = r"'^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$'"


def first_number_sql(c: str) -> str:
    tok = f"split_part({c}, '|', 1)"
    return f"CASE WHEN regexp_matches({tok}, {_NUM}) THEN TRY_CAST(trim({tok}) AS DOUBLE) END"


MOTOR_FIRST_NUMBERS_SQL = f"""
SELECT patno, event_id, {first_number_sql('nupsourc')} AS nupsourc, {first_number_sql('np1rtot')} AS np1rtot
FROM ({MOTOR_ASSESSMENTS_SQL}) m
WHERE {first_number_sql('nupsourc')} IS NOT NULL OR {first_number_sql('np1rtot')} IS NOT NULL
"""


def forms_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """All five visit forms combined to one row per subject visit; same-named
    columns merged by first-seen distinct values in (table, rec_id) order. The
    shared columns come out as columns, every other item in one map."""
    tables = [read_table(spark, root, n) for n in FORM_ORDER]
    return merge_distinct(tables, KEYS, order="rec_id", shared_first=MOTOR_SHARED, map_name="items")


def _forms_first_seen_sql() -> str:
    parts = []
    for rank, t in enumerate(FORM_ORDER):
        cols = [c for c in TABLE_COLUMNS[t] if c not in KEYS]
        cells = ", ".join(
            f"{{'column': '{c}', 'value': {text_of(c, c in DOUBLE_COLUMNS.get(t, ()))}}}" for c in cols
        )
        parts.append(f"SELECT patno, event_id, {rank} AS rnk, rec_id AS pos, unnest([{cells}]) AS cell FROM {t}")
    shared = ",\n  ".join(f"max(CASE WHEN c.\"column\" = '{c}' THEN c.merged END) AS {c}" for c in MOTOR_SHARED)
    names = ", ".join(f"'{c}'" for c in MOTOR_SHARED)
    return f"""
WITH l AS (SELECT patno, event_id, rnk, pos, cell['column'] AS "column", cell['value'] AS value
           FROM ({" UNION ALL ".join(parts)}) u),
f AS (SELECT patno, event_id, "column", value, min((rnk, pos)) AS first FROM l WHERE value IS NOT NULL GROUP BY ALL),
c AS (SELECT patno, event_id, "column", string_agg(value, '|' ORDER BY first, value) AS merged FROM f GROUP BY ALL),
k AS (SELECT DISTINCT patno, event_id FROM l)
SELECT k.patno, k.event_id,
  {shared},
  map_from_entries(coalesce(list({{'key': c."column", 'value': c.merged}})
    FILTER (WHERE c."column" IS NOT NULL AND c."column" NOT IN ({names})), [])) AS items
FROM k LEFT JOIN c ON k.patno IS NOT DISTINCT FROM c.patno AND k.event_id IS NOT DISTINCT FROM c.event_id
GROUP BY k.patno, k.event_id
"""


FORMS_FIRST_SEEN_SQL = _forms_first_seen_sql()


def mean_score_by_visit_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Mean part 1 total per visit and cohort, reading the first number of each
    reconciled (possibly conflicting) cell."""
    from ..functions.text import first_token, first_token_number

    part1 = consolidate(read_table(spark, root, "updrs_part1"), KEYS)
    subjects = consolidate(read_table(spark, root, "participants"), [SUBJECT]).select(
        SUBJECT, first_token("cohort").alias("cohort")
    )
    scored = part1.select(SUBJECT, VISIT, first_token_number("np1rtot").alias("score")).where(F.col("score").isNotNull())
    joined = scored.join(subjects, SUBJECT, "left")
    return joined.groupBy(VISIT, "cohort").agg(F.count(F.lit(1)).alias("n"), F.avg("score").alias("mean_score"))


MEAN_SCORE_BY_VISIT_COHORT_SQL = f"""
WITH p1 AS (SELECT patno, event_id, {sorted_set(text_of('np1rtot'))} AS np1rtot FROM updrs_part1 GROUP BY patno, event_id),
subj AS (SELECT patno, split_part({sorted_set(text_of('cohort'))}, '|', 1) AS cohort FROM participants GROUP BY patno),
scored AS (SELECT patno, event_id, {first_number_sql('np1rtot')} AS score FROM p1)
SELECT s.event_id, subj.cohort, count(*) AS n, avg(score) AS mean_score
FROM scored s LEFT JOIN subj ON s.patno = subj.patno
WHERE score IS NOT NULL
GROUP BY s.event_id, subj.cohort
"""
