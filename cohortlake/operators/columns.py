"""Column-level operators: key normalisation, renaming, suffix handling,
row filters on text and reading numbers out of conflict cells.

All of them are projections or filters, so they fuse into the scan's
whole-stage code and never shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.conflicts import pairwise
from ..functions.text import col_of, first_token_number


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def strip_prefix(c, prefix: str) -> Column:
    """Text with exactly one leading ``prefix`` removed (case-sensitive)."""
    c = col_of(c).cast("string")
    return F.when(c.startswith(prefix), F.substring(c, len(prefix) + 1, 1 << 30)).otherwise(c)


# Header names some exports use for the standard key and metric columns.
KEY_ALIASES = {"clinical_event": "event_id", "missing_freq": "missingfreq"}


def normalize_keys(
    df: DataFrame,
    subject: str = "patno",
    visit: str = "event_id",
    strip: str = "SUBJ-",
    aliases: dict | None = None,
) -> DataFrame:
    """Subject as text with one leading ``strip`` prefix removed; aliased key or
    metric headers renamed to the standard name when that name is absent."""
    aliases = KEY_ALIASES if aliases is None else aliases
    renames = {a: t for a, t in aliases.items() if a in df.columns and t not in df.columns}
    if renames:
        df = df.withColumnsRenamed(renames)
    if subject in df.columns:
        df = df.withColumn(subject, strip_prefix(subject, strip))
    if visit in df.columns:
        df = df.withColumn(visit, _q(visit).cast("string"))
    return df


def namespaced_names(columns, prefix: str, keys, collide_with=None) -> list[str]:
    """New names: ``prefix_name`` for every non-key column, or with
    ``collide_with`` only for the names that also occur there."""
    keys = set(keys)
    clash = None if collide_with is None else set(collide_with)
    out = []
    for c in columns:
        rename = c not in keys and (clash is None or c in clash)
        out.append(f"{prefix}_{c}" if rename else c)
    return out


def namespace_columns(df: DataFrame, prefix: str, keys, collide_with=None) -> DataFrame:
    """Prefix the non-key columns of ``df`` (all, or only those colliding)."""
    return df.toDF(*namespaced_names(df.columns, prefix, keys, collide_with))


def sanitized_names(columns) -> list[str]:
    """Rename leftover ``X_x`` / ``X_y`` columns to ``X_col``, ``X_col1``, ... in
    column order, never reusing a name already present or already given."""
    taken = set(columns)
    out = []
    for c in columns:
        if c.endswith("_x") or c.endswith("_y"):
            base = c[:-2] + "_col"
            new, i = base, 0
            while new in taken:
                i += 1
                new = f"{base}{i}"
            taken.add(new)
            out.append(new)
        else:
            out.append(c)
    return out


def sanitize_suffixes(df: DataFrame) -> DataFrame:
    return df.toDF(*sanitized_names(df.columns))


def resolve_suffixed(df: DataFrame, bases=None, left: str = "_x", right: str = "_y") -> DataFrame:
    """Fold each ``X_x`` / ``X_y`` pair into ``X`` by the pairwise rule (left first).

    ``bases`` limits the folding to the listed names; a lone suffixed column is
    renamed to its base. The folded column replaces an existing ``X`` in place,
    else it is added last. Runs as one projection.
    """
    cols = df.columns
    found = sorted({c[: -len(left)] for c in cols if c.endswith(left)} | {c[: -len(right)] for c in cols if c.endswith(right)})
    if bases is not None:
        found = [b for b in found if b in set(bases)]
    merged: dict[str, Column] = {}
    for b in found:
        lx, ry = b + left, b + right
        if lx in cols and ry in cols:
            merged[b] = pairwise(F.col(f"`{lx}`").cast("string"), F.col(f"`{ry}`").cast("string")).alias(b)
        else:
            merged[b] = _q(lx if lx in cols else ry).alias(b)
    dropped = {b + s for b in found for s in (left, right)}
    out, placed = [], set()
    for c in cols:
        if c in dropped:
            continue
        if c in merged:
            out.append(merged[c])
            placed.add(c)
        else:
            out.append(_q(c))
    out += [merged[b] for b in found if b not in placed]
    return df.select(*out)


def contains_any_lower(c, terms) -> Column:
    """True when lower(c) contains any term; null text gives false."""
    low = F.lower(col_of(c))
    cond = F.lit(False)
    for t in terms:
        cond = cond | low.contains(t.lower())
    return F.coalesce(cond, F.lit(False))


def exclude_terms(df: DataFrame, column: str, terms) -> DataFrame:
    """Drop rows whose lower-cased ``column`` contains any term; null text is kept."""
    return df.filter(~contains_any_lower(column, terms))


def select_subjects(df: DataFrame, subject: str, predicate: Column) -> DataFrame:
    """Distinct subjects with at least one row matching ``predicate`` (null is false),
    with the number of matching rows."""
    return df.filter(F.coalesce(predicate, F.lit(False))).groupBy(_q(subject)).agg(F.count(F.lit(1)).alias("n_rows"))


def first_numeric(df: DataFrame, keys, columns) -> DataFrame:
    """The first '|' token of each listed cell as a double; rows where all are null drop."""
    out = df.select(*[_q(k) for k in keys], *[first_token_number(c).alias(c) for c in columns])
    return out.dropna(how="all", subset=list(columns))


def select_features(df: DataFrame, feature: str = "feature", prefix: str | None = None, contains: str | None = None) -> DataFrame:
    """Keep long-form rows whose feature name starts with ``prefix`` and contains
    ``contains`` (case-sensitive); when no feature matches, keep every row.

    "Does any feature match?" is a scalar subquery of the same plan, so the
    result stays lazy and Spark can share the input's shuffles between the
    test and the filter.
    """
    cond = F.lit(True)
    if prefix:
        cond = cond & _q(feature).startswith(prefix)
    if contains:
        cond = cond & _q(feature).contains(contains)
    cond = F.coalesce(cond, F.lit(False))
    any_match = df.select(F.max(cond.cast("int"))).scalar()
    return df.filter(cond | (F.coalesce(any_match, F.lit(0)) == 0))


def name_matches(c, prefix: str, contains: str | None = None, not_contains: str | None = None) -> Column:
    """File base name test: starts with ``prefix``, contains / lacks the given text."""
    c = col_of(c)
    cond = c.startswith(prefix)
    if contains:
        cond = cond & c.contains(contains)
    if not_contains:
        cond = cond & ~c.contains(not_contains)
    return F.coalesce(cond, F.lit(False))


def name_token(c, token: int, sep: str = "_") -> Column:
    """The ``token``-th (from 1) ``sep``-separated token of the name, null if absent."""
    parts = F.split(col_of(c), sep, -1)
    return F.when(F.size(parts) >= token, F.element_at(parts, token))
