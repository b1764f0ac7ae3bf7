"""The study's rules (visit calendar, month dates, dose rules) spelled as SQL
text, so that what a job returns can also be stated as plain SQL over the
same tables and compared in the tests."""

from __future__ import annotations

from ..functions.calendar import visit_order, visit_schedule
from ..functions.clinical import LEDD_RULES

MONTH_SQL_PATTERN = "'^(0?[1-9]|1[0-2])/[0-9]{4}$'"
STRIP_SQL = r"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def month_sql(x: str) -> str:
    return (
        f"CASE WHEN regexp_matches({x}, {MONTH_SQL_PATTERN}) THEN "
        f"make_date(CAST(split_part({x}, '/', 2) AS INTEGER), CAST(split_part({x}, '/', 1) AS INTEGER), 1) END"
    )


def strip_sql(x: str) -> str:
    return STRIP_SQL.format(x=x)


def months_sql(visit: str) -> str:
    whens = " ".join(f"WHEN '{k}' THEN {v}" for k, v in visit_schedule().items())
    return f"(CASE {visit} {whens} END)::BIGINT"


def rank_sql(visit: str) -> str:
    whens = " ".join(f"WHEN '{k}' THEN {i + 1}" for i, k in enumerate(visit_order()))
    return f"(CASE {visit} {whens} END)::BIGINT"


def _alt_sql(alt: dict, name: str, route: str) -> str:
    parts = [f"contains({name}, '{frag}')" for frag in alt["name"]]
    if "route" in alt:
        parts.append(f"contains({route}, '{alt['route']}')")
    if "route_lower" in alt:
        parts.append(f"contains(lower({route}), '{alt['route_lower']}')")
    return "(" + " AND ".join(parts) + ")"


def rule_sql(name: str = "lower(ledtrt)", route: str = "leddosstr") -> str:
    """Number of the first dose rule that matches."""
    whens = " ".join(
        "WHEN coalesce(" + " OR ".join(_alt_sql(a, name, route) for a in alts) + f", false) THEN {n}"
        for n, alts, _, _ in LEDD_RULES
    )
    return f"(CASE {whens} END)::BIGINT"


def rule_value_sql(rule: str, d: str = "(leddstrmg * leddose * leddosfrq)") -> str:
    whens = []
    for n, _, kind, v in LEDD_RULES:
        if kind == "fixed":
            whens.append(f"WHEN {n} THEN {float(v)}")
        elif kind == "times":
            whens.append(f"WHEN {n} THEN {float(v)} * {d}")
    return f"(CASE {rule} {' '.join(whens)} END)::DOUBLE"


def rule_factor_sql(rule: str) -> str:
    whens = [f"WHEN {n} THEN {float(v)}" for n, _, kind, v in LEDD_RULES if kind == "factor"]
    return f"(CASE {rule} {' '.join(whens)} END)::DOUBLE"
