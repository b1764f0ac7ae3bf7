"""Searches for patterns across subjects: conditions that come together, proteins that follow a
score, levels freed of plate effects, controls for each patient, and what a new release changed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import to_text
from ..operators.columns import name_token, strip_prefix
from ..operators.merge import broadcast_if_small
from ..sources.tables import read_table, save_table
from .medications import CLEAN_CONCOMITANT_MEDS_SQL, clean_concomitant_meds
from .outcomes import HEALTHY, PARKINSONS
from .vitals import distinct_records

PROTEIN = ["projectid", "tissue", "uniprot", "assay"]
SCORES = {"np2ptot": "updrs_part2", "mcatot": "cognition_scores"}
BRIDGE = "100007"  # the subject measured on every plate
MIN_POINTS = 3


def _same(columns: dict[str, str]) -> Column:
    """Join condition under which nulls are equal."""
    return reduce(Column.__and__, [F.col(a).eqNullSafe(F.col(b)) for a, b in columns.items()])


def with_place(rows: DataFrame, group: list[str], step: str, order: list[str]) -> DataFrame:
    """Add ``place``: how many rows of the group come up to and including this one, by ``step`` and then ``order``. Rows are counted within a step, and the totals of
    earlier steps are added, so that no task has to sort a large group."""
    keys = [*group, step]
    earlier = Window.partitionBy(*group).orderBy(step).rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(*keys).agg(F.count("*").alias("total"))
    before = totals.select(
        *[F.col(name).alias(f"{name}_of") for name in keys], F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = rows.withColumn("within", F.count("*").over(within))
    return counted.join(before, _same({name: f"{name}_of" for name in keys})).select(
        *rows.columns, (F.col("before") + F.col("within")).alias("place"))


def condition_pairs(meds: DataFrame, codes: DataFrame) -> DataFrame:
    """Pairs of indication codes that subjects have both of, with their lift, from a cleaned log.

    Subjects with the same conditions are counted together first; the pairs of a set are at most
    those of the code table."""
    listed = broadcast_if_small(codes.select("code").distinct())
    subjects = meds.join(listed, F.col("cmindc") == F.col("code"), "left").groupBy("patno").agg(
        F.sort_array(F.collect_set("code")).alias("codes"))
    pairs = F.flatten(F.transform("codes", lambda a: F.transform(
        F.filter("codes", lambda b: b >= a), lambda b: F.struct(a.alias("code_a"), b.alias("code_b")))))
    # A pair of a code with itself counts the subjects with it, a pair of nulls counts everyone.
    everyone = F.array(F.struct(F.lit(None).cast("bigint").alias("code_a"), F.lit(None).cast("bigint").alias("code_b")))
    counts = save_table(
        subjects.groupBy("codes").agg(F.count("*").alias("n")).select("n", F.explode(F.concat(everyone, pairs)).alias("pair"))
        .groupBy("pair.code_a", "pair.code_b").agg(F.sum("n").alias("n")), "condition-pairs")
    found = counts.where("code_a < code_b").withColumnRenamed("n", "n_both")
    for side in ("a", "b"):
        own = counts.where("code_a = code_b").select(F.col("code_a").alias(f"code_{side}"), F.col("n").alias(f"n_{side}"))
        labels = codes.select(F.col("code").alias(f"code_{side}"), F.col("label").alias(f"label_{side}"))
        found = found.join(own, f"code_{side}").join(labels, f"code_{side}")
    total = counts.where("code_a IS NULL").select(F.col("n").alias("n_subjects")).first()
    return found.withColumn("n_subjects", F.lit(total[0] if total else 0).cast("bigint")).select(
        "code_a", "code_b", "label_a", "label_b", "n_a", "n_b", "n_both", "n_subjects",
        (F.col("n_both").cast("double") * F.col("n_subjects") / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"))


def comorbidity_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Conditions that occur together in the same subjects, by what their medications are for."""
    return condition_pairs(clean_concomitant_meds(spark, root), read_table(spark, root, "indication_codes"))


COMORBIDITY_PAIRS_SQL = f"""
WITH s AS (SELECT DISTINCT patno, code, label FROM ({CLEAN_CONCOMITANT_MEDS_SQL}) m JOIN indication_codes i ON m.cmindc = i.code),
n AS (SELECT code, count(*) AS n FROM s GROUP BY code),
p AS (SELECT a.code AS code_a, b.code AS code_b, a.label AS label_a, b.label AS label_b, count(*) AS n_both
      FROM s a JOIN s b ON a.patno = b.patno AND a.code < b.code GROUP BY ALL),
t AS (SELECT count(DISTINCT patno) AS n_subjects FROM concomitant_meds)
SELECT code_a, code_b, label_a, label_b, x.n AS n_a, y.n AS n_b, n_both, n_subjects, n_both * n_subjects / (x.n * y.n) AS lift
FROM p JOIN n x ON x.code = code_a JOIN n y ON y.code = code_b CROSS JOIN t
"""


def _panel_levels(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "npx_results").select(
        "src_file", "src_row", strip_prefix("patno", "SUBJ-").alias("patno"), "event_id", "plateid", "projectid",
        name_token("src_file", 4).alias("tissue"), "uniprot", "assay", F.when(~F.isnan("npx"), F.col("npx")).alias("npx"))


def plate_corrected_npx(spark: SparkSession, root: str, bridge: str = BRIDGE) -> DataFrame:
    """Every protein level less the shift of its plate: how far the levels of the subject
    ``bridge`` on that plate typically lie from that subject's usual ones."""
    rows = _panel_levels(spark, root)
    bridged = rows.where((F.col("patno") == bridge) & F.col("npx").isNotNull())
    usual = bridged.groupBy(*[F.col(name).alias(f"{name}_of") for name in PROTEIN]).agg(F.median("npx").alias("usual"))
    shifts = bridged.join(usual, _same({name: f"{name}_of" for name in PROTEIN})).groupBy("plateid").agg(
        F.median(F.col("npx") - F.col("usual")).alias("shift"))
    # Stored, so that Spark knows its size when it chooses how to join it to all rows.
    return rows.join(save_table(shifts, "plate-shifts"), "plateid", "left").select(
        "src_file", "src_row", "patno", "event_id", "plateid", "npx", F.round("shift", 8).alias("shift"),
        F.round(F.col("npx") - F.col("shift"), 8).alias("corrected"))


PANEL_LEVELS_SQL = """
SELECT src_file, src_row, CASE WHEN starts_with(patno, 'SUBJ-') THEN substr(patno, 6) ELSE patno END AS patno, event_id, plateid,
  projectid, string_split(src_file, '_')[4] AS tissue, uniprot, assay, CASE WHEN NOT isnan(npx) THEN npx END AS npx FROM npx_results
"""
PLATE_CORRECTED_NPX_SQL = f"""
WITH r AS ({PANEL_LEVELS_SQL}), b AS (SELECT * FROM r WHERE patno = '{BRIDGE}' AND npx IS NOT NULL),
d AS (SELECT plateid, npx, median(npx) OVER (PARTITION BY projectid, tissue, uniprot, assay) AS usual FROM b),
s AS (SELECT plateid, median(npx - usual) AS shift FROM d GROUP BY plateid)
SELECT src_file, src_row, patno, event_id, r.plateid, npx, round(shift, 8) AS shift, round(npx - shift, 8) AS corrected
FROM r LEFT JOIN s ON r.plateid = s.plateid
"""


def with_mean_rank(points: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """Add ``name``: the rank of ``value`` in its group, equal values sharing their mean rank.

    Values are ranked within steps of 0.01, and the sizes of earlier steps are added. ``points``
    should be a stored table, since it is read twice, but only once sent to other tasks."""
    stepped = points.withColumn("step", F.floor(F.col(value) * 100))
    earlier = Window.partitionBy(group).orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    before = stepped.groupBy(group, "step").agg(F.count("*").alias("n")).select(
        group, "step", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy(group, "step").orderBy(value)
    equal = F.count("*").over(within.rangeBetween(Window.currentRow, Window.currentRow))
    return stepped.withColumn("within", F.rank().over(within) + (equal - 1) / 2).join(before, [group, "step"]).select(
        *points.columns, (F.col("before") + F.col("within")).alias(name))


def numbered_levels(rows: DataFrame, proteins: DataFrame) -> DataFrame:
    """Levels with the number that ``proteins`` gives their protein in place of its four names, dealt
    out by subject visit and protein.

    Few rows share both, and one level takes less room than the state of a median."""
    named = broadcast_if_small(proteins.withColumnsRenamed({name: f"{name}_of" for name in PROTEIN}))
    return rows.join(named, _same({name: f"{name}_of" for name in PROTEIN})).select(
        "patno", "event_id", "protein", "npx").repartition("patno", "event_id", "protein")


def protein_score_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Spearman's correlation of each protein's level with the motor and the cognition score of
    the same visit. Repeated measurements of a visit are one point, their median."""
    visit = ["patno", "event_id"]
    rows = _panel_levels(spark, root).where("npx IS NOT NULL AND event_id IS NOT NULL")
    # Stored, so that each protein keeps its number.
    proteins = save_table(rows.select(*PROTEIN).distinct().withColumn("protein", F.monotonically_increasing_id()), "proteins")
    levels = numbered_levels(rows, proteins).groupBy(*visit, "protein").agg(F.median("npx").alias("level"))
    scores = [
        distinct_records(read_table(spark, root, table).select("rec_id", *visit, F.col(score).cast("double").alias("value")))
        .where("value IS NOT NULL AND event_id IS NOT NULL").withColumn("score", F.lit(score)) for score, table in SCORES.items()]
    scored = reduce(DataFrame.unionByName, scores).groupBy(*visit, "score").agg(F.median("value").alias("value"))
    group = F.struct("protein", "score").alias("group")
    points = save_table(levels.join(scored, visit).select(group, "level", "value"), "protein-scores")
    # Scores have few different values: their ranks follow from the counts of each.
    counts = with_mean_rank(points, "group", "level", "x").groupBy("group", "value").agg(
        F.count("*").alias("n"), F.sum("x").alias("x"), F.sum(F.col("x") * F.col("x")).alias("xx"),
        F.min("x").alias("least"), F.max("x").alias("most"))
    upto = Window.partitionBy("group").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.withColumn("y", F.sum("n").over(upto) - (F.col("n") - 1) / 2)
    n, mean = F.col("n"), (F.col("n") + 1) / 2
    sums = ranked.groupBy("group").agg(
        F.sum("n").alias("n"), F.sum("xx").alias("xx"), F.sum(F.col("x") * F.col("y")).alias("xy"),
        F.sum(F.col("n") * F.col("y") * F.col("y")).alias("yy"),
        ((F.min("least") < F.max("most")) & (F.min("y") < F.max("y"))).alias("varied"))
    off = lambda name: F.col(name) - n * mean * mean
    return sums.where(n >= MIN_POINTS).select("group.*", "*").join(broadcast_if_small(proteins), "protein").select(
        *PROTEIN, "score", "n", F.when(F.col("varied"), F.round(off("xy") / F.sqrt(off("xx")) / F.sqrt(off("yy")), 8)).alias("rho"))


PROTEIN_SCORE_CORRELATION_SQL = f"""
WITH l AS (SELECT patno, event_id, projectid, tissue, uniprot, assay, median(npx) AS level FROM ({PANEL_LEVELS_SQL})
           WHERE npx IS NOT NULL AND event_id IS NOT NULL GROUP BY ALL),
s AS ({" UNION ALL ".join(f"SELECT '{score}' AS score, patno, event_id, median({score}) AS value FROM "
                          f"(SELECT DISTINCT ON (rec_id) * FROM {table}) WHERE {score} IS NOT NULL GROUP BY ALL"
                          for score, table in SCORES.items())}),
p AS (SELECT l.*, score, value FROM l JOIN s ON l.patno = s.patno AND l.event_id = s.event_id),
r AS (SELECT projectid, tissue, uniprot, assay, score,
        rank() OVER (PARTITION BY projectid, tissue, uniprot, assay, score ORDER BY level)
          + count(*) OVER (PARTITION BY projectid, tissue, uniprot, assay, score, level) / 2 AS x,
        rank() OVER (PARTITION BY projectid, tissue, uniprot, assay, score ORDER BY value)
          + count(*) OVER (PARTITION BY projectid, tissue, uniprot, assay, score, value) / 2 AS y FROM p)
SELECT projectid, tissue, uniprot, assay, score, count(*) AS n,
  round(covar_pop(x, y) / nullif(stddev_pop(x) * stddev_pop(y), 0), 8) AS rho
FROM r GROUP BY ALL HAVING count(*) >= {MIN_POINTS}
"""


def matched_controls(spark: SparkSession, root: str) -> DataFrame:
    """A healthy control of the same sex and age in years for each Parkinson's subject. The first
    subject of a group, by age and id, gets its first control, and so on; none is used twice."""
    one = lambda name: F.when(F.min(name) == F.max(name), F.min(name)).alias(name)
    age = F.min(F.when(~F.isnan("enroll_age"), F.col("enroll_age"))).alias("age")
    people = read_table(spark, root, "participants").groupBy("patno").agg(one("cohort"), one("sex"), age).where(
        F.col("cohort").isin(PARKINSONS, HEALTHY)).withColumn("years", F.floor("age"))
    matchable = F.col("sex").isNotNull() & F.col("age").isNotNull()
    placed = with_place(people.where(matchable), ["cohort", "sex", "years"], "age", ["patno"])
    controls = placed.where(F.col("cohort") == HEALTHY).select(
        "sex", "years", "place", F.col("patno").alias("control"), F.col("age").alias("control_age"))
    matched = placed.where(F.col("cohort") == PARKINSONS).join(controls, ["sex", "years", "place"], "left")
    others = people.where((F.col("cohort") == PARKINSONS) & ~matchable)
    return matched.select("patno", "sex", "age", "control", "control_age").unionByName(
        others.select("patno", "sex", "age"), allowMissingColumns=True)


MATCHED_CONTROLS_SQL = f"""
WITH p AS (SELECT patno, CASE WHEN min(cohort) = max(cohort) THEN min(cohort) END AS cohort,
             CASE WHEN min(sex) = max(sex) THEN min(sex) END AS sex, min(enroll_age) FILTER (WHERE NOT isnan(enroll_age)) AS age
           FROM participants GROUP BY patno),
r AS (SELECT *, row_number() OVER (PARTITION BY cohort, sex, floor(age) ORDER BY age, patno) AS place FROM p)
SELECT a.patno, a.sex, a.age, b.patno AS control, b.age AS control_age
FROM r a LEFT JOIN r b ON b.cohort = {HEALTHY} AND a.sex = b.sex AND floor(a.age) = floor(b.age) AND a.place = b.place
WHERE a.cohort = {PARKINSONS}
"""


def record_changes(old: DataFrame, new: DataFrame, key: str = "rec_id", subject: str = "patno") -> DataFrame:
    """What differs between two releases of a table whose rows are told apart by ``key``: a row
    per added or removed record, and one per changed cell with both values as text.

    Rows that repeat a key are copies. A column that only one release has is null in the other."""
    columns = [name for name in dict.fromkeys([*new.columns, *old.columns]) if name != key]

    def cells(release: DataFrame, name: str) -> DataFrame:
        value = lambda c: to_text(c, release.schema[c].dataType) if c in release.columns else F.lit(None).cast("string")
        return release.dropDuplicates([key]).select(key, F.struct(*[value(c).alias(c) for c in columns]).alias(name))

    def entry(change: str, column: str | None = None) -> Column:
        value = lambda release: F.col(f"{release}.`{column}`") if column else F.lit(None).cast("string")
        return F.struct(F.lit(change).alias("change"), F.lit(column).cast("string").alias("column"),
                        value("old").alias("old_value"), value("new").alias("new_value"))

    changed = F.filter(F.array(*[entry("changed", c) for c in columns]), lambda e: ~e["old_value"].eqNullSafe(e["new_value"]))
    entries = (F.when(F.col("old").isNull(), F.array(entry("added"))).when(F.col("new").isNull(), F.array(entry("removed")))
               .otherwise(changed))
    owner = F.when(F.col("new").isNull(), F.col(f"old.{subject}")).otherwise(F.col(f"new.{subject}"))
    return cells(old, "old").join(cells(new, "new"), key, "full").select(
        key, owner.alias(subject), F.explode(entries).alias("entry")).select(key, subject, "entry.*")


def release_changes(old: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
    """Every record added, removed or changed between two releases of the same tables, by name."""
    parts = [record_changes(old[name], new[name]).select(F.lit(name).alias("table"), "*") for name in old]
    return reduce(DataFrame.unionByName, parts)
