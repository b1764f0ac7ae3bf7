"""Small helpers that spell the reconciliation rules in SQL text, used to state
what a job returns as plain SQL over the same tables (checked by the tests)."""

from __future__ import annotations


def text_of(col: str, is_double: bool = False) -> str:
    """SQL rendering of a value as text; NaN counts as missing."""
    if is_double:
        return f"CASE WHEN isnan({col}) THEN NULL ELSE CAST({col} AS VARCHAR) END"
    return f"CAST({col} AS VARCHAR)"


def sorted_set(expr: str) -> str:
    """Distinct non-null texts, sorted, '|'-joined; null when there is none."""
    return f"string_agg(DISTINCT {expr}, '|' ORDER BY {expr})"


def sorted_set_columns(columns, doubles=()) -> str:
    return ",\n  ".join(f"{sorted_set(text_of(c, c in doubles))} AS {c}" for c in columns)


def pairwise(left: str, right: str) -> str:
    """Pairwise fold of two texts: empty sides give way, equal or close keep left."""
    num = r"'^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$'"

    def n(x):
        return f"CASE WHEN regexp_matches({x}, {num}) THEN TRY_CAST(trim({x}) AS DOUBLE) END"

    def blank(x):
        return f"({x} IS NULL OR regexp_matches({x}, '^\\s*$'))"

    return (
        f"CASE WHEN {blank(left)} AND {blank(right)} THEN NULL "
        f"WHEN {blank(left)} THEN {right} WHEN {blank(right)} THEN {left} "
        f"WHEN {left} = {right} THEN {left} "
        f"WHEN {n(left)} IS NOT NULL AND {n(right)} IS NOT NULL "
        f"AND abs({n(left)} - {n(right)}) <= 1e-8 + 1e-5 * abs({n(right)}) THEN {left} "
        f"ELSE {left} || '|' || {right} END"
    )
