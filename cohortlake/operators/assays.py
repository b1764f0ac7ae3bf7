"""Laboratory results to long feature matrices.

Single-value sources (one test value per row) and multi-metric panels (several
metrics per protein) are each processed for all of their sources in one pass
over the results table, with the source as a grouping column: a source never
costs a scan of its own, and every step is an aggregation or an aggregate
joined back, never a window over a subject's rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import col_of, strip_ws, to_text
from .columns import name_token, normalize_keys, strip_prefix
from .reshape import harmonize_case, keep_first, pivot_metrics, qualify_by_unit


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def longest_prefix(c, prefixes) -> Column:
    """The longest of ``prefixes`` that starts the text, else null."""
    c = col_of(c)
    out = None
    for p in sorted(prefixes, key=len, reverse=True):
        cond = F.coalesce(c.startswith(p), F.lit(False))
        out = F.when(cond, F.lit(p)) if out is None else out.when(cond, F.lit(p))
    return out


def export_source(c, sep_pattern: str = r"^(.*?)_[0-9]+of[0-9]+") -> Column:
    """Source of an export file: its name before the first ``_<k>of<n>`` token."""
    c = col_of(c)
    found = F.regexp_extract(c, sep_pattern, 1)
    return F.when(found != "", found).otherwise(c)


def tag_sources(df: DataFrame, file_col: str, sources: dict, known_prefixes) -> DataFrame:
    """One row per (row, source) it belongs to, as column ``source``.

    A row's file belongs to the known prefix that is longest among those
    starting its name; a source is a set of such prefixes, so one row can feed
    several sources (for example a plain and a combined source).
    """
    own = longest_prefix(file_col, known_prefixes)
    names = F.array(*[F.when(own.isin(list(spec["prefixes"])), F.lit(name)) for name, spec in sources.items()])
    tagged = df.withColumn("source", F.explode(F.filter(names, lambda x: x.isNotNull())))
    return tagged


def single_value_features(
    df: DataFrame,
    sources: dict,
    known_prefixes,
    file_col: str = "src_file",
    row_col: str = "src_row",
    subject: str = "patno",
    visit: str = "clinical_event",
    name: str = "testname",
    unit: str = "units",
    value: str = "testvalue",
) -> DataFrame:
    """Long feature matrix of single-value sources.

    ``sources`` maps a source name to ``{"prefixes": [...], "feature_prefix":
    str, "harmonize": bool}``. Nameless rows are dropped. Where ``harmonize``
    holds, a name spelled in several cases within the source is upper-cased
    and a name repeated within one (subject, visit) gets ``_<unit>``. Per
    (source, subject, visit, sex, cohort, name) the first row in (file, row)
    order wins, whatever its value.

    Output: source, patno, event_id, sex, cohort, feature, value.
    """
    tagged = tag_sources(df.where(_q(name).isNotNull()), file_col, sources, known_prefixes)
    plain = [n for n, s in sources.items() if not s.get("harmonize", True)]
    flag = ~F.col("source").isin(plain) if plain else F.lit(True)
    tagged = tagged.withColumn("__raw", _q(name)).withColumn("__h", flag)
    cased = harmonize_case(tagged, name, ["source"])
    cased = cased.withColumn(name, F.when(F.col("__h"), _q(name)).otherwise(F.col("__raw")))
    qualified = qualify_by_unit(cased, ["source", subject, visit], name, unit)
    qualified = qualified.withColumn(name, F.when(F.col("__h"), _q(name)).otherwise(F.col("__raw")))
    firsts = keep_first(
        qualified, ["source", subject, visit, "sex", "cohort", name], [file_col, row_col], [value]
    )
    prefix = F.create_map(*[x for n, s in sources.items() for x in (F.lit(n), F.lit(s["feature_prefix"]))])
    return firsts.select(
        "source",
        _q(subject).alias("patno"),
        _q(visit).alias("event_id"),
        "sex",
        "cohort",
        F.concat(F.element_at(prefix, F.col("source")), F.lit("_"), _q(name)).alias("feature"),
        _q(value).alias("value"),
    )


NPX_METRICS = ("missingfreq", "lod", "npx")


def with_file_order(df: DataFrame, file_col: str = "src_file", row_col: str = "src_row", name: str = "_ord") -> DataFrame:
    """Add ``name``, a struct that sorts rows by file name, then row number."""
    return df.withColumn(name, F.struct(_q(file_col).alias("file"), _q(row_col).cast("bigint").alias("row")))


def panel_features(
    df: DataFrame,
    projects=None,
    tissue_token: int | None = 4,
    metrics=NPX_METRICS,
    file_col: str = "src_file",
    row_col: str = "src_row",
    strip: str = "SUBJ-",
    stack: bool = True,
) -> DataFrame:
    """Long metric values of multi-metric panels: per (subject, visit) and feature
    ``<project>[_<tissue>]_<uniprot>_<assay>_<METRIC>``, the first non-null
    value of the metric in (file, row) order; a feature whose metric is
    always null keeps a null row.

    Output: source (``project_<id>``), patno, event_id, feature, value. Without ``stack`` a
    feature has one row, with a column for each metric.
    """
    if projects is not None:
        df = df.where(F.col("projectid").isin(list(projects)))
    parts = [F.col("projectid").cast("string")]
    if tissue_token:
        parts.append(name_token(file_col, tissue_token))
    parts += [F.col("uniprot"), F.col("assay")]
    keyed = with_file_order(df, file_col, row_col).select(
        F.concat(F.lit("project_"), F.col("projectid").cast("string")).alias("source"),
        strip_prefix("patno", strip).alias("patno"),
        F.col("event_id").cast("string").alias("event_id"),
        F.concat_ws("_", *parts).alias("__feature"),
        "_ord",
        *[_q(m) for m in metrics],
    )
    return pivot_metrics(keyed, ["source", "patno", "event_id"], F.col("__feature"), metrics, ["_ord"], stack=stack)


# Read-count metrics of panel exports that report raw counts next to NPX values, and the
# count-file column each metric is read from.
COUNT_METRICS = {
    "count": "count",
    "incub": "incubationcontrolcount",
    "amp": "amplificationcontrolcount",
    "ext": "extensioncontrolcount",
}


def panel_and_count_features(
    npx: DataFrame,
    counts: DataFrame,
    projects=None,
    tissue_token: int | None = 4,
    file_col: str = "src_file",
    row_col: str = "src_row",
    strip: str = "SUBJ-",
) -> DataFrame:
    """Long feature values of a project exported as NPX files and read-count files.

    Each kind is pivoted on its own metrics, then the two long results are
    stacked: in wide form that is the outer join of both matrices on the key,
    and a feature only one kind reports gets only that kind's metric columns.
    Either kind may be None; the kind present is returned alone.
    Output as :func:`panel_features`.
    """
    parts = []
    if npx is not None:
        parts.append(panel_features(npx, projects, tissue_token, NPX_METRICS, file_col, row_col, strip))
    if counts is not None:
        renames = {col: m for m, col in COUNT_METRICS.items() if col in counts.columns and col != m}
        named = counts.withColumnsRenamed(renames)
        parts.append(panel_features(named, projects, tissue_token, list(COUNT_METRICS), file_col, row_col, strip))
    if not parts:
        raise ValueError("neither NPX nor count rows were given")
    return reduce(DataFrame.unionByName, parts)


# Result metrics of the blood chemistry and haematology export: result, low and high end of range.
LAB_METRICS = ("lsires", "lsilorng", "lsihirng")


def lab_test_features(
    df: DataFrame,
    code: str = "ltstcode",
    name: str = "ltstname",
    metrics=LAB_METRICS,
    feature_prefix: str = "BCH",
    order=("src_file", "src_row"),
    subject: str = "patno",
    visit: str = "event_id",
    strip: str = "SUBJ-",
    value_type: str = "double",
) -> DataFrame:
    """Long metric values of a clinical-laboratory export: per (subject, visit)
    and feature ``<prefix>_<code>_<name>_<METRIC>``, the first non-null value
    of each metric in file order. Code and name are stripped and spaces in
    the name become ``_``; a missing one is ``nan``. Values are numbers; with
    ``value_type="string"`` text stays as given (results such as 'Negative')
    and numbers are rendered in shortest form.

    Output: patno, event_id, feature, value.
    """
    keyed = normalize_keys(df, subject, visit, strip)
    order = list(order)
    if len(order) == 2:
        keyed, order = with_file_order(keyed, order[0], order[1], "__ord"), ["__ord"]
    if value_type == "string":
        keyed = keyed.withColumns({m: to_text(m, keyed.schema[m].dataType) for m in metrics})
    part = lambda text: F.coalesce(text, F.lit("nan"))
    feature = F.concat_ws(
        "_", F.lit(feature_prefix), part(strip_ws(code)), part(F.regexp_replace(strip_ws(name), " ", "_"))
    )
    long = pivot_metrics(keyed, [subject, visit], feature, metrics, order, value_type=value_type)
    return long.select(_q(subject).alias("patno"), _q(visit).alias("event_id"), "feature", "value")


def as_text_values(long: DataFrame) -> DataFrame:
    """The value column rendered as text (integers without '.0', NaN as null)."""
    return long.withColumn("value", to_text("value", long.schema["value"].dataType))
