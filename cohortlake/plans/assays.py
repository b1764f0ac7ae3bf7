"""Biospecimen jobs: export-file selection and validation, key normalisation,
the single-value and panel feature matrices and their merge into one study
matrix keyed by subject visit."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.conflicts import sorted_distinct_text
from ..functions.text import is_blank, to_text
from ..operators.assays import (
    NPX_METRICS,
    as_text_values,
    export_source,
    lab_test_features,
    longest_prefix,
    panel_and_count_features,
    panel_features,
    single_value_features,
)
from ..operators.columns import name_matches, name_token, normalize_keys, select_features, strip_prefix
from ..operators.reshape import expand_wide, harmonize_case, keep_first, qualify_by_unit
from ..session import shared_dir
from ..sources.exports import apply_types, scan_by_prefix
from ..sources.tables import read_table
from .sqltext import sorted_set

# File-name prefixes of the single-value laboratory exports.
SINGLE_VALUE_PREFIXES = (
    "Project_151_pQTL_in_CSF",
    "Project_151_pQTL_in_CSF_Batch_Corrected",
    "Metabolomic_Analysis_of_LRRK2_PD",
    "Metabolomic_Analysis_of_LRRK2_PD_CSF",
    "Project_177_untargeted_proteomics",
    "Current_Biospecimen_Analysis_Results",
    "Targeted_untargeted_MS_proteomics_of_urine",
)

# Feature-name prefix of each single-value export.
FEATURE_PREFIXES = {
    "Project_151_pQTL_in_CSF": "151",
    "Project_151_pQTL_in_CSF_Batch_Corrected": "151",
    "Metabolomic_Analysis_of_LRRK2_PD": "LRRK2",
    "Metabolomic_Analysis_of_LRRK2_PD_CSF": "LRRK2",
    "Project_177_untargeted_proteomics": "177",
    "Current_Biospecimen_Analysis_Results": "BIO",
    "Targeted_untargeted_MS_proteomics_of_urine": "URINE",
}

# Exports whose names are used as spelled (no case harmonising, no unit suffix).
PLAIN_NAME_PREFIXES = ("Targeted_untargeted_MS_proteomics_of_urine",)

# Named single-value sources of the study matrix and the exports each reads.
SINGLE_VALUE_SOURCES = {
    "project_151_pQTL_CSF": ["Project_151_pQTL_in_CSF"],
    "project_151_pQTL_CSF_batch_corrected": ["Project_151_pQTL_in_CSF_Batch_Corrected"],
    "metabolomic_lrrk2": ["Metabolomic_Analysis_of_LRRK2_PD"],
    "metabolomic_lrrk2_csf": ["Metabolomic_Analysis_of_LRRK2_PD", "Metabolomic_Analysis_of_LRRK2_PD_CSF"],
    "project_177": ["Project_177_untargeted_proteomics"],
    "current_biospecimen": ["Current_Biospecimen_Analysis_Results"],
    "urine_proteomics": ["Targeted_untargeted_MS_proteomics_of_urine"],
}

# Named panel sources of the study matrix and their project ids.
PANEL_SOURCES = {"project_9000": 9000, "project_222": 222, "project_196": 196}

SOURCE_ORDER = list(SINGLE_VALUE_SOURCES) + list(PANEL_SOURCES)


def _assays(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "assay_results")


def _panels(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "npx_results")


def source_spec(prefixes) -> dict:
    first = prefixes[0]
    return {
        "prefixes": list(prefixes),
        "feature_prefix": FEATURE_PREFIXES[first],
        "harmonize": first not in PLAIN_NAME_PREFIXES,
    }


# --- export files ------------------------------------------------------------------------------


def files_by_prefix(
    spark: SparkSession,
    root: str,
    prefix: str = "Project_151_pQTL_in_CSF",
    contains: str | None = None,
    not_contains: str | None = "Batch_Corrected",
    token: int = 4,
) -> DataFrame:
    """Result rows from export files whose name starts with ``prefix`` (and
    contains / lacks the given text), with the ``token``-th name token."""
    a = _assays(spark, root)
    is_csv = F.col("src_file").endswith(".csv") | F.col("src_file").endswith(".CSV")
    kept = a.where(name_matches("src_file", prefix, contains, not_contains) & is_csv)
    return kept.select("src_file", "src_row", "patno", "testname", "testvalue", name_token("src_file", token).alias("name_token"))


FILES_BY_PREFIX_SQL = """
SELECT src_file, src_row, patno, testname, testvalue,
  CASE WHEN len(string_split(src_file, '_')) >= 4 THEN string_split(src_file, '_')[4] END AS name_token
FROM assay_results
WHERE starts_with(src_file, 'Project_151_pQTL_in_CSF') AND NOT contains(src_file, 'Batch_Corrected')
  AND (suffix(src_file, '.csv') OR suffix(src_file, '.CSV'))
"""

# Fields a single-value result row must carry, in the order they are checked.
REQUIRED_FIELDS = ("patno", "clinical_event", "testname")


def check_required(df: DataFrame, required=REQUIRED_FIELDS) -> DataFrame:
    """Add ``status`` ('ok' / 'rejected') and ``reason`` ('missing <field>' for the
    first field that is null or blank)."""
    reason = None
    for f in required:
        cond = is_blank(F.col(f).cast("string"))
        reason = F.when(cond, F.lit(f"missing {f}")) if reason is None else reason.when(cond, F.lit(f"missing {f}"))
    return df.withColumns({"status": F.when(reason.isNull(), "ok").otherwise("rejected"), "reason": reason})


def checked_results(spark: SparkSession, root: str) -> DataFrame:
    """Every single-value result row with its validation status and reason."""
    return check_required(_assays(spark, root)).select("src_file", "src_row", "status", "reason")


def _blank_sql(c: str) -> str:
    return f"({c} IS NULL OR regexp_matches(CAST({c} AS VARCHAR), '^\\s*$'))"


CHECKED_RESULTS_SQL = f"""
SELECT src_file, src_row, CASE WHEN r IS NULL THEN 'ok' ELSE 'rejected' END AS status, r AS reason FROM (
  SELECT src_file, src_row, CASE WHEN {_blank_sql('patno')} THEN 'missing patno'
    WHEN {_blank_sql('clinical_event')} THEN 'missing clinical_event'
    WHEN {_blank_sql('testname')} THEN 'missing testname' END AS r FROM assay_results) t
"""


STATUS_COLUMNS = ("src_file", "src_row", "status", "reason")


def write_checked(df: DataFrame, accepted_path: str, quarantine_path: str, required=REQUIRED_FIELDS) -> None:
    """Write the accepted rows unchanged, and the rejected rows as (file, row,
    status, reason) to the quarantine table."""
    checked = check_required(df, required)
    checked.where(F.col("status") == "ok").drop("status", "reason").write.mode("overwrite").parquet(accepted_path)
    checked.where(F.col("status") == "rejected").select(*STATUS_COLUMNS).write.mode("overwrite").parquet(quarantine_path)


def checked_and_written(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validate every single-value result row, write accepted rows to
    ``<out>/accepted`` and rejected ones to ``<out>/quarantine``, and return
    every row's status and reason as read back from the two tables."""
    out = out or shared_dir(spark, "checked-results")
    accepted, quarantine = f"{out}/accepted", f"{out}/quarantine"
    write_checked(_assays(spark, root), accepted, quarantine)
    ok = spark.read.parquet(accepted).select(
        "src_file", "src_row", F.lit("ok").alias("status"), F.lit(None).cast("string").alias("reason")
    )
    return ok.unionByName(spark.read.parquet(quarantine))


# --- keys and names ----------------------------------------------------------------------------


def panel_keys(spark: SparkSession, root: str) -> DataFrame:
    """Panel rows with canonical subject and visit keys."""
    return normalize_keys(_panels(spark, root)).select("src_row", "patno", "event_id")


PANEL_KEYS_SQL = """
SELECT src_row, CASE WHEN starts_with(patno, 'SUBJ-') THEN substr(patno, 6) ELSE patno END AS patno, event_id FROM npx_results
"""


def _source_of_file():
    return longest_prefix("src_file", SINGLE_VALUE_PREFIXES)


def _source_sql(col: str = "src_file") -> str:
    whens = " ".join(
        f"WHEN starts_with({col}, '{p}') THEN '{p}'" for p in sorted(SINGLE_VALUE_PREFIXES, key=len, reverse=True)
    )
    return f"CASE {whens} END"


def harmonized_test_names(spark: SparkSession, root: str) -> DataFrame:
    """Test names upper-cased where their export spells them in several cases."""
    a = _assays(spark, root).withColumn("source", _source_of_file())
    return harmonize_case(a, "testname", ["source"]).select("src_row", "testname")


HARMONIZED_TEST_NAMES_SQL = f"""
WITH a AS (SELECT *, {_source_sql()} AS source FROM assay_results),
m AS (SELECT source, upper(testname) AS u FROM (SELECT DISTINCT source, testname FROM a WHERE testname IS NOT NULL)
      GROUP BY source, upper(testname) HAVING count(*) > 1)
SELECT a.src_row, CASE WHEN m.u IS NOT NULL THEN upper(a.testname) ELSE a.testname END AS testname
FROM a LEFT JOIN m ON a.source IS NOT DISTINCT FROM m.source AND upper(a.testname) = m.u
"""


def unit_qualified_names(spark: SparkSession, root: str) -> DataFrame:
    """Test names with '_<unit>' where the name repeats within a subject visit."""
    return qualify_by_unit(_assays(spark, root), ["patno", "clinical_event"], "testname", "units").select(
        "src_row", "testname"
    )


UNIT_QUALIFIED_NAMES_SQL = """
WITH c AS (SELECT patno, clinical_event, testname, count(*) AS n FROM assay_results WHERE testname IS NOT NULL GROUP BY ALL)
SELECT a.src_row, CASE WHEN c.n > 1 THEN a.testname || '_' || coalesce(a.units, 'nan') ELSE a.testname END AS testname
FROM assay_results a LEFT JOIN c ON a.patno = c.patno AND a.clinical_event = c.clinical_event AND a.testname = c.testname
"""


def first_results(spark: SparkSession, root: str) -> DataFrame:
    """The first row (file, then row order) per subject, visit and test name."""
    return keep_first(
        _assays(spark, root), ["patno", "clinical_event", "testname"], ["src_file", "src_row"], ["src_row", "testvalue"]
    )


FIRST_RESULTS_SQL = """
SELECT patno, clinical_event, testname, src_row, testvalue FROM (
  SELECT *, row_number() OVER (PARTITION BY patno, clinical_event, testname ORDER BY src_file, src_row) AS rn
  FROM assay_results) t WHERE rn = 1
"""


# --- feature matrices --------------------------------------------------------------------------


def single_value_assays(spark: SparkSession, root: str, source: str = "Project_151_pQTL_in_CSF") -> DataFrame:
    """Feature matrix (one row per key and feature) of the single-value export
    whose file-name prefix is ``source``."""
    long = single_value_features(_assays(spark, root), {source: source_spec([source])}, SINGLE_VALUE_PREFIXES)
    return long.drop("source")


def single_value_assays_from_csv(
    spark: SparkSession,
    root: str,
    prefix: str = "Project_151_pQTL_in_CSF",
    contains: str | None = None,
    not_contains: str | None = "Batch_Corrected",
) -> DataFrame:
    """Feature matrix of one single-value source read from its CSV export files
    below ``root`` (files, or folders written by Spark, named
    ``<prefix>_<k>of<n>_<date>.csv``). Header names are matched without case,
    sex and cohort are typed from their text, and "first row" follows the
    files' own order, so the result equals :func:`single_value_assays` on the
    same rows."""
    raw = scan_by_prefix(spark, root, prefix, contains, not_contains)
    named = raw.toDF(*[c if c.startswith("_") else c.strip().lower() for c in raw.columns])
    typed = apply_types(named, ["sex", "cohort"])
    long = single_value_features(typed, {prefix: source_spec([prefix])}, [prefix], file_col="_file", row_col="_ord")
    return long.drop("source")


def _single_value_sql(prefixes, feature_prefix: str, harmonize: bool = True) -> str:
    prefixes = [prefixes] if isinstance(prefixes, str) else list(prefixes)
    picked = ", ".join(f"'{p}'" for p in prefixes)
    cased = (
        f"""m AS (SELECT upper(testname) AS u FROM (SELECT DISTINCT testname FROM s) GROUP BY 1 HAVING count(*) > 1),
h AS (SELECT s.* REPLACE (CASE WHEN m.u IS NOT NULL THEN upper(s.testname) ELSE s.testname END AS testname)
      FROM s LEFT JOIN m ON upper(s.testname) = m.u),
c AS (SELECT patno, clinical_event, testname, count(*) AS n FROM h GROUP BY ALL),
q AS (SELECT h.* REPLACE (CASE WHEN c.n > 1 THEN h.testname || '_' || coalesce(h.units, 'nan') ELSE h.testname END AS testname)
      FROM h JOIN c ON h.patno = c.patno AND h.clinical_event = c.clinical_event AND h.testname = c.testname)"""
        if harmonize
        else "q AS (SELECT * FROM s)"
    )
    return f"""
WITH s AS (SELECT * FROM assay_results WHERE testname IS NOT NULL AND {_source_sql()} IN ({picked})),
{cased},
r AS (SELECT *, row_number() OVER (PARTITION BY patno, clinical_event, sex, cohort, testname ORDER BY src_file, src_row) AS rn FROM q)
SELECT patno, clinical_event AS event_id, sex, cohort, '{feature_prefix}_' || testname AS feature, testvalue AS value
FROM r WHERE rn = 1
"""


SINGLE_VALUE_ASSAYS_SQL = _single_value_sql("Project_151_pQTL_in_CSF", "151")


def npx_panels(spark: SparkSession, root: str, project: int = 9000) -> DataFrame:
    """Per-feature metric values (MISSINGFREQ, LOD, NPX) of one panel project."""
    return panel_features(_panels(spark, root), [project]).drop("source")


def _npx_sql(project: int) -> str:
    metrics = ["missingfreq", "lod", "npx"]
    firsts = ", ".join(f"arg_min({m}, (src_file, src_row)) FILTER (WHERE {m} IS NOT NULL) AS {m}" for m in metrics)
    unions = " UNION ALL ".join(
        f"SELECT patno, event_id, f || '_{m.upper()}' AS feature, {m} AS value FROM g" for m in metrics
    )
    return f"""
WITH k AS (SELECT CASE WHEN starts_with(patno, 'SUBJ-') THEN substr(patno, 6) ELSE patno END AS patno, event_id,
           concat_ws('_', CAST(projectid AS VARCHAR), string_split(src_file, '_')[4], uniprot, assay) AS f, *
             EXCLUDE (patno, event_id)
           FROM npx_results WHERE projectid = {project}),
g AS (SELECT patno, event_id, f, {firsts} FROM k GROUP BY patno, event_id, f)
{unions}
"""


NPX_PANELS_SQL = _npx_sql(9000)


def _merged_matrix_sql() -> str:
    singles = " UNION ALL ".join(
        f"SELECT '{name}' AS source, patno, event_id, feature, value FROM "
        f"({_single_value_sql(prefixes, source_spec(prefixes)['feature_prefix'], source_spec(prefixes)['harmonize'])}) x"
        for name, prefixes in SINGLE_VALUE_SOURCES.items()
    )
    panels = " UNION ALL ".join(
        f"SELECT '{name}' AS source, patno, event_id, feature, "
        f"CASE WHEN isnan(value) THEN NULL ELSE CAST(value AS VARCHAR) END AS value FROM ({_npx_sql(project)}) y"
        for name, project in PANEL_SOURCES.items()
    )
    column = "source || '_' || feature"
    return f"""
WITH sv AS ({singles}), pn AS ({panels})
SELECT patno, event_id, {column} AS "column", {sorted_set('value')} AS value FROM sv GROUP BY patno, event_id, {column}
UNION ALL
SELECT patno, event_id, {column} AS "column", value FROM pn
"""


MERGE_BIOSPECIMEN_SOURCES_SQL = _merged_matrix_sql()


def blood_chemistry(results: DataFrame, value_type: str = "double") -> DataFrame:
    """Blood chemistry and haematology results (columns patno, event_id,
    ltstcode, ltstname, lsires, lsilorng, lsihirng, src_file, src_row) as
    per-visit values of ``BCH_<code>_<name>_<METRIC>`` features."""
    return lab_test_features(results, value_type=value_type)


def olink_panel(export: DataFrame, project: int | None = None) -> DataFrame:
    """A panel export whose headers use the aliases ``clinical_event`` and
    ``missing_freq`` and whose file names carry no tissue token, as per-visit
    values of ``<project>_<uniprot>_<assay>_<METRIC>`` features."""
    keyed = normalize_keys(export)
    return panel_features(keyed, None if project is None else [project], tissue_token=None).drop("source")


def npx_with_counts(npx: DataFrame, counts: DataFrame, project: int = 196) -> DataFrame:
    """One project's NPX metrics and raw read counts (COUNT, INCUB, AMP, EXT,
    read from the count files' count and incubation, amplification and
    extension control count columns) as one long feature matrix, the outer
    join of both on subject visit."""
    return panel_and_count_features(npx, counts, [project]).drop("source")


def pick_sources(include=None, exclude=None) -> list[str]:
    """Source names in load order: ``include`` when given, else all but ``exclude``.
    Unknown names raise ValueError."""
    unknown = {*(include or ()), *(exclude or ())} - set(SOURCE_ORDER)
    if unknown:
        raise ValueError(f"unknown assay sources {sorted(unknown)}; known: {', '.join(SOURCE_ORDER)}")
    if include:
        return [s for s in SOURCE_ORDER if s in set(include)]
    return [s for s in SOURCE_ORDER if s not in set(exclude or ())]


def _single_value_long(spark: SparkSession, root: str, picked) -> DataFrame | None:
    singles = {s: source_spec(SINGLE_VALUE_SOURCES[s]) for s in picked if s in SINGLE_VALUE_SOURCES}
    if not singles:
        return None
    sv = single_value_features(_assays(spark, root), singles, SINGLE_VALUE_PREFIXES)
    return sv.select("source", "patno", "event_id", "feature", "value")


def _panel_long(spark: SparkSession, root: str, picked) -> DataFrame | None:
    projects = [PANEL_SOURCES[s] for s in picked if s in PANEL_SOURCES]
    if not projects:
        return None
    return as_text_values(panel_features(_panels(spark, root), projects))


def biospecimen_long(spark: SparkSession, root: str, include=None, exclude=None) -> DataFrame:
    """Long features of the picked sources: source, patno, event_id, feature, value (text).

    All single-value sources come from one pass over the results table and all
    panel projects from one pass over the panel table; an unpicked table is
    never read.
    """
    picked = pick_sources(include, exclude)
    parts = [p for p in (_single_value_long(spark, root, picked), _panel_long(spark, root, picked)) if p is not None]
    return reduce(DataFrame.unionByName, parts)


def _cells(long: DataFrame) -> DataFrame:
    return long.select("source", "patno", "event_id", F.concat_ws("_", "source", "feature").alias("column"), "value")


def _single_value_cells(spark: SparkSession, root: str, picked) -> DataFrame | None:
    """Cells of the single-value sources, whose first rows are kept per sex and cohort too: the
    values of a subject visit and column are reconciled by the sorted-set rule."""
    singles = _single_value_long(spark, root, picked)
    return None if singles is None else _cells(singles).groupBy("source", "patno", "event_id", "column").agg(
        sorted_distinct_text(F.col("value")).alias("value"))


def packed_cells(spark: SparkSession, root: str, include=None, exclude=None) -> DataFrame:
    """The study matrix with the metrics of a panel feature side by side: patno, event_id, and
    ``assays``, a struct of a column name and its values, which :func:`unpacked` reads."""
    picked = pick_sources(include, exclude)
    pack = lambda table, name, values: table.select("patno", "event_id", F.struct(name.alias("name"), F.array(*values).alias("values")).alias("assays"))
    parts = []
    singles = _single_value_cells(spark, root, picked)
    if singles is not None:
        parts.append(pack(singles, F.col("column"), ["value"]))
    projects = [PANEL_SOURCES[s] for s in picked if s in PANEL_SOURCES]
    if projects:
        panels = panel_features(_panels(spark, root), projects, stack=False)
        parts.append(pack(panels, F.concat_ws("_", "source", "feature"), [to_text(m, panels.schema[m].dataType) for m in NPX_METRICS]))
    if not parts:
        return spark.createDataFrame([], "patno string, event_id string, assays struct<name: string, values: array<string>>")
    return reduce(DataFrame.unionByName, parts)


def unpacked(cells: Column) -> Column:
    """The map from column name to value that a list of packed cells stands for."""
    entry = lambda name, value: F.struct(name.alias("column"), value.alias("value"))
    metrics = lambda cell: F.array(*[
        entry(F.concat(cell["name"], F.lit(f"_{m.upper()}")), F.get(cell["values"], i)) for i, m in enumerate(NPX_METRICS)])
    return F.map_from_entries(F.flatten(F.transform(cells, lambda cell: F.when(
        F.size(cell["values"]) == 1, F.array(entry(cell["name"], F.get(cell["values"], 0)))).otherwise(metrics(cell)))))


def matrix_by_source(spark: SparkSession, root: str, include=None, exclude=None) -> DataFrame:
    """The study matrix in long form with its source: source, patno, event_id,
    column (``<source>_<feature>``) and value, reconciled per (subject, visit,
    column) by the sorted-set rule.

    Panel features are already one value per (subject, visit, feature) - the
    panel pivot is keyed on exactly that - so only the single-value part, whose
    first rows are kept per sex and cohort too, is reconciled; the largest
    table is shuffled once.
    """
    picked = pick_sources(include, exclude)
    parts = []
    singles = _single_value_cells(spark, root, picked)
    if singles is not None:
        parts.append(singles)
    panels = _panel_long(spark, root, picked)
    if panels is not None:
        parts.append(_cells(panels))
    if not parts:
        return spark.createDataFrame([], "source string, patno string, event_id string, column string, value string")
    return reduce(DataFrame.unionByName, parts)


def merge_biospecimen_sources(spark: SparkSession, root: str, include=None, exclude=None) -> DataFrame:
    """The study matrix in long form: one row per (subject, visit, column)."""
    return matrix_by_source(spark, root, include, exclude).drop("source")


def with_numbered_columns(written: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and the number of the column of each cell of a written matrix, dealt out by ``keys``.

    Cells hardly ever repeat, so counting them where they are read would only fill memory, and
    numbers are far smaller than the names. There is one name for each feature."""
    names = written.select("column").distinct().withColumn("number", F.monotonically_increasing_id())
    return written.join(F.broadcast(names), "column").select(*keys, "number").repartition(*keys)


def biospecimen_report(written: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Surplus rows per repeated (subject, visit, column) key of a written
    matrix, and rows and subject visits per source."""
    keys = ["patno", "event_id"]
    surplus = with_numbered_columns(written, keys).groupBy(*keys).agg(
        (F.count("*") - F.count_distinct("number")).alias("surplus")
    ).agg(F.coalesce(F.sum("surplus"), F.lit(0)).alias("surplus_rows"))
    per_source = written.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("patno", "event_id").alias("n_keys")
    )
    return surplus, per_source


def write_biospecimen_matrix(spark: SparkSession, root: str, out: str, include=None, exclude=None) -> tuple[DataFrame, DataFrame]:
    """Write the merged study matrix (Parquet, long form, one folder per source)
    and return its key audit and rows per source, computed from what was written."""
    matrix = matrix_by_source(spark, root, include, exclude)
    matrix.write.mode("overwrite").partitionBy("source").parquet(out)
    # Without any source there is no file to tell the columns from.
    return biospecimen_report(spark.read.schema(matrix.schema).parquet(out))


def merged_biospecimen_matrix(spark: SparkSession, root: str, include=None, exclude=None, out: str | None = None) -> DataFrame:
    """Merge the picked sources, write the matrix to ``<out>/matrix`` (default: a fresh shared
    folder), and return it as written. ``<out>/surplus_rows`` holds the number of surplus key rows,
    ``<out>/source_rows`` the rows and subject visits of each source."""
    out = out or shared_dir(spark, "biospecimen-matrix")
    surplus, per_source = write_biospecimen_matrix(spark, root, f"{out}/matrix", include, exclude)
    surplus.write.mode("overwrite").parquet(f"{out}/surplus_rows")
    per_source.write.mode("overwrite").parquet(f"{out}/source_rows")
    cells = "source string, patno string, event_id string, column string, value string"
    return spark.read.schema(cells).parquet(f"{out}/matrix").select("patno", "event_id", "column", "value")


def current_results_features(spark: SparkSession, root: str, prefix: str = "BIO_", contains: str | None = "APOE") -> DataFrame:
    """Features of the current-results export whose name starts with ``prefix`` and
    contains ``contains``; every feature when none matches."""
    m = single_value_assays(spark, root, "Current_Biospecimen_Analysis_Results")
    return select_features(m, "feature", prefix, contains)


CURRENT_RESULTS_FEATURES_SQL = f"""
WITH m AS ({_single_value_sql("Current_Biospecimen_Analysis_Results", "BIO")}),
hit AS (SELECT count(*) > 0 AS found FROM m WHERE starts_with(feature, 'BIO_') AND contains(feature, 'APOE'))
SELECT m.* FROM m, hit WHERE NOT hit.found OR (starts_with(feature, 'BIO_') AND contains(feature, 'APOE'))
"""


def wide_assay_matrix(spark: SparkSession, root: str, source: str = "project_222") -> DataFrame:
    """One source's study-matrix cells expanded to one column per feature."""
    long = merge_biospecimen_sources(spark, root, include=[source])
    return expand_wide(long, ["patno", "event_id"], "column", "value")


WIDE_ASSAY_MATRIX_SQL = f"""
PIVOT (SELECT patno, event_id, 'project_222_' || feature AS "column",
         CASE WHEN isnan(value) THEN NULL ELSE CAST(value AS VARCHAR) END AS value FROM ({_npx_sql(222)}) y)
ON "column" USING first(value) GROUP BY patno, event_id
"""


# --- summaries ---------------------------------------------------------------------------------


def source_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct subject visits and distinct features per export source."""
    a = _assays(spark, root).select(
        export_source("src_file").alias("source"),
        F.lit("assay_results").alias("table"),
        F.struct(strip_prefix("patno", "SUBJ-").alias("p"), F.col("clinical_event").alias("e")).alias("key"),
        F.col("testname").alias("feature"),
    )
    n = _panels(spark, root).select(
        export_source("src_file").alias("source"),
        F.lit("npx_results").alias("table"),
        F.struct(strip_prefix("patno", "SUBJ-").alias("p"), F.col("event_id").alias("e")).alias("key"),
        F.concat_ws("\u0001", "uniprot", "assay").alias("feature"),
    )
    both = a.unionByName(n)
    return both.groupBy("source", "table").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("key").alias("n_keys"), F.count_distinct("feature").alias("n_features")
    ).select("source", "table", "n_rows", "n_keys", "n_features")


SOURCE_SUMMARY_SQL = r"""
WITH u AS (
  SELECT regexp_extract(src_file, '^(.*?)_[0-9]+of[0-9]+', 1) AS source, 'assay_results' AS "table",
    (CASE WHEN starts_with(patno, 'SUBJ-') THEN substr(patno, 6) ELSE patno END, clinical_event) AS key, testname AS feature
  FROM assay_results
  UNION ALL
  SELECT regexp_extract(src_file, '^(.*?)_[0-9]+of[0-9]+', 1), 'npx_results',
    (CASE WHEN starts_with(patno, 'SUBJ-') THEN substr(patno, 6) ELSE patno END, event_id), uniprot || chr(1) || assay
  FROM npx_results)
SELECT source, "table", count(*) AS n_rows, count(DISTINCT key) AS n_keys, count(DISTINCT feature) AS n_features
FROM u GROUP BY ALL
"""
