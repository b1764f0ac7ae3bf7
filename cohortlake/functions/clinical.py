"""Clinical rule tables: blood-pressure bands, levodopa-equivalent dose rules,
drugs left out of dose totals and indication fallbacks.

Rules are plain data compiled into one ``CASE WHEN`` expression, so a whole
table is cleaned in a single projection with no shuffle and no Python worker.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of

# Blood-pressure band codes and their labels.
BP_LABELS = {0: "Normal", 1: "Elevated", 2: "Stage 1 HTN", 3: "Stage 2 HTN", 4: "Hypertensive crisis"}

# Systolic/diastolic column pairs and the prefix of the columns each pair produces.
BP_PAIRS = (("syssup", "diasup", "sup_bp"), ("sysstnd", "diastnd", "stnd_bp"))

# Anticholinergic drugs, excluded from levodopa-equivalent dose totals (lower-case name fragments).
ANTICHOLINERGIC_TERMS = ("benztropine", "cogentin", "biperden", "akineton", "budipin", "parkinsan")

# Levodopa-equivalent daily dose rules, tried in order on the lower-cased drug name; the first
# match wins. Each alternative lists name fragments that must all occur, and optionally a
# fragment of the strength/route text ("route" is case-sensitive, "route_lower" is matched
# against the lower-cased text). Results: "fixed" is the number itself, "times" multiplies
# d = strength mg * units per dose * doses per day, "factor" means the dose is "LD x <number>",
# a fraction of the levodopa dose.
LEDD_RULES = [
    (1, [{"name": ("safinamide",)}, {"name": ("xadago",)}], "fixed", 150.0),
    (2, [{"name": ("zonisamide",)}, {"name": ("trihex",)}], "fixed", 100.0),
    (3, [{"name": ("infusion",)}, {"name": ("duopa",)}], "times", 1.1),
    (4, [{"name": ("inhal",)}, {"name": ("inbrija",)}], "times", 0.69),
    (5, [{"name": ("madopar",)}, {"name": ("benseraz",)}], "times", 0.85),
    (6, [{"name": ("istradefylline",)}, {"name": ("nourianz",)}], "factor", 0.2),
    (7, [{"name": ("tolcapone",)}, {"name": ("opicapone",)}], "factor", 0.5),
    (8, [{"name": ("entacapone",)}], "factor", 0.33),
    (9, [{"name": ("prami",)}, {"name": ("rasa",)}, {"name": ("azil",)}], "times", 100.0),
    (10, [{"name": ("ropini",)}, {"name": ("requip",)}], "times", 20.0),
    (11, [{"name": ("rotigo",)}, {"name": ("neupro",)}], "times", 30.3),
    (12, [{"name": ("piri",)}], "times", 1.0),
    (13, [{"name": ("apomorph", "pen")}, {"name": ("seleg",), "route": "PO"}], "times", 10.0),
    (14, [{"name": ("apomorph", "film")}, {"name": ("kynmobi",)}], "times", 1.5),
    (15, [{"name": ("seleg",), "route_lower": "subling"}], "times", 80.0),
    (16, [{"name": ("osmolex",)}], "times", 1.0),
    (17, [{"name": ("gocovri",)}, {"name": ("amantad", " cr")}], "times", 1.25),
    (18, [{"name": ("amantad",)}], "times", 1.0),
    (19, [{"name": ("rytary",)}, {"name": ("levodopa", "extended")}, {"name": ("levodopa", " er")},
          {"name": ("levodopa", "prolonged")}], "times", 0.5),
    (20, [{"name": ("levodopa", "control")}, {"name": ("levodopa", " cr")}, {"name": ("retard", "sinemet")}],
     "times", 0.75),
    (21, [{"name": ("carbidopa/levodopa",)}], "times", 1.0),
]

# Indication codes for medication rows with neither code nor indication text, by exact drug name.
NO_TEXT_INDICATION = {"ASPIRIN": 17, "GINKOBIL": 22, "HUMULIN NPH": 11}
OTHER_CODE = 25
UNKNOWN_LABEL = "UNKNOWN"


def literal_map(mapping: dict) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def bp_band(sys, dia, missing: str = "null") -> Column:
    """Band code of one reading; the first matching band wins.

    The third band uses 'or', so 190/85 is band 2. With ``missing="null"`` a
    reading lacking either value has no band; with ``"fallthrough"`` a
    comparison with a missing value is simply false, so the tests run on
    (both missing gives band 3, 110 over missing gives band 2).
    """
    s, d = col_of(sys), col_of(dia)

    def test(c: Column) -> Column:
        return F.coalesce(c, F.lit(False))

    bands = (
        F.when(test((s < 120) & (d < 80)), F.lit(0))
        .when(test((s < 130) & (d < 80)), F.lit(1))
        .when(test(s < 140) | test(d < 90), F.lit(2))
        .when(test(s >= 180) | test(d >= 120), F.lit(4))
        .otherwise(F.lit(3))
    )
    if missing == "fallthrough":
        return bands.cast("bigint")
    return F.when(s.isNull() | d.isNull(), F.lit(None).cast("bigint")).otherwise(bands).cast("bigint")


def bp_label(code) -> Column:
    c = col_of(code)
    return F.when(c.isNotNull(), F.try_element_at(literal_map(BP_LABELS), c))


def contains_any(text, terms) -> Column:
    """True when the text contains any of the terms; false for null text."""
    t = col_of(text)
    cond = F.lit(False)
    for term in terms:
        cond = cond | t.contains(term)
    return F.coalesce(cond, F.lit(False))


def _alternative(name: Column, route: Column, alt: dict) -> Column:
    cond = F.lit(True)
    for frag in alt["name"]:
        cond = cond & name.contains(frag)
    if "route" in alt:
        cond = cond & route.contains(alt["route"])
    if "route_lower" in alt:
        cond = cond & F.lower(route).contains(alt["route_lower"])
    return F.coalesce(cond, F.lit(False))


def ledd_rule(name, route, rules=LEDD_RULES) -> Column:
    """Number of the first dose rule matching the drug name (and route text), else null."""
    n = F.lower(col_of(name))
    r = col_of(route)
    expr = None
    for number, alternatives, _, _ in rules:
        cond = F.lit(False)
        for alt in alternatives:
            cond = cond | _alternative(n, r, alt)
        expr = F.when(cond, F.lit(number)) if expr is None else expr.when(cond, F.lit(number))
    return expr.cast("bigint")


def ledd_value(rule, daily_mg, rules=LEDD_RULES) -> Column:
    """Numeric dose a rule gives: a fixed number or a multiple of the daily milligrams."""
    kinds = literal_map({n: k for n, _, k, _ in rules})
    numbers = literal_map({n: float(v) for n, _, _, v in rules})
    r = col_of(rule)
    kind = F.when(r.isNotNull(), F.try_element_at(kinds, r))
    number = F.when(r.isNotNull(), F.try_element_at(numbers, r))
    return F.when(kind == "fixed", number).when(kind == "times", number * col_of(daily_mg)).cast("double")


def ledd_factor(rule, rules=LEDD_RULES) -> Column:
    """Fraction of the levodopa dose for rules whose result is 'LD x f'."""
    factors = literal_map({n: float(v) for n, _, k, v in rules if k == "factor"})
    r = col_of(rule)
    return F.when(r.isNotNull(), F.try_element_at(factors, r)).cast("double")
