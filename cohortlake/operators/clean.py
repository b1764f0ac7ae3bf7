"""Rule-based cleaning of the medical-history tables.

The rules (visit calendar, blood-pressure bands, dose-equivalence rules,
indication fall-backs) are data compiled into single ``CASE WHEN`` or map
lookup expressions, so each table is cleaned in one projection with no
shuffle and no Python worker. Free-text indications are classified once per
distinct text with equi-joins against the lexicon and the code labels.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import months_from_baseline
from ..functions.clinical import (
    ANTICHOLINERGIC_TERMS,
    BP_PAIRS,
    LEDD_RULES,
    NO_TEXT_INDICATION,
    OTHER_CODE,
    UNKNOWN_LABEL,
    bp_band,
    bp_label,
    ledd_factor,
    ledd_rule,
    ledd_value,
    literal_map,
)
from ..functions.dates import parse_month
from ..functions.text import col_of, is_blank, number_of, strip_ws
from .columns import exclude_terms
from .merge import broadcast_if_small, spread_null_key


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def parse_month_dates(df: DataFrame, columns) -> DataFrame:
    """'MM/YYYY' or 'M/YYYY' text to the first day of the month; anything else null."""
    return df.withColumns({c: parse_month(c) for c in columns})


def add_visit_months(df: DataFrame, visit: str = "event_id", out: str = "months") -> DataFrame:
    """Months from baseline of each scheduled visit code; null otherwise."""
    return df.withColumn(out, months_from_baseline(visit))


def band_blood_pressure(df: DataFrame, pairs=BP_PAIRS, missing: str = "null") -> DataFrame:
    """Add ``<prefix>_code`` and ``<prefix>_label`` for each (systolic, diastolic,
    prefix); ``missing`` as in :func:`bp_band`."""
    cols = {}
    for sys, dia, prefix in pairs:
        code = bp_band(sys, dia, missing)
        cols[f"{prefix}_code"] = code
        cols[f"{prefix}_label"] = bp_label(code)
    return df.withColumns(cols)


def recode_uncertain(df: DataFrame, columns, uncertain: float | None = 0.5) -> DataFrame:
    """Replace the answer 2 ('uncertain') with ``uncertain`` (may be None) as doubles."""
    u = F.lit(uncertain).cast("double")
    return df.withColumns({c: F.when(_q(c) == 2, u).otherwise(_q(c).cast("double")) for c in columns})


# 'LD x <number>': a dose given as a fraction of the levodopa dose.
LD_FACTOR_PATTERN = r"^\s*LD\s*x\s*([0-9]*\.?[0-9]+)\s*$"


def daily_mg(strength: str = "leddstrmg", per_dose: str = "leddose", per_day: str = "leddosfrq") -> Column:
    """Strength (mg) times units per dose times doses per day; null if any is null."""
    return _q(strength) * _q(per_dose) * _q(per_day)


def with_dose_rule(df: DataFrame, name: str = "ledtrt", route: str = "leddosstr", rules=LEDD_RULES) -> DataFrame:
    """Add ``rule`` (first matching name rule), then ``ledd_value`` and
    ``ledd_factor`` that rule gives; the rule chain is evaluated once per row."""
    ruled = df.withColumn("rule", ledd_rule(name, route, rules))
    return ruled.withColumns(
        {"ledd_value": ledd_value("rule", daily_mg(), rules), "ledd_factor": ledd_factor("rule", rules)}
    )


def equivalent_dose(df: DataFrame, dose: str = "ledd", name: str = "ledtrt", route: str = "leddosstr", rules=LEDD_RULES) -> DataFrame:
    """Levodopa-equivalent daily dose columns.

    A recorded dose is kept: a number goes to ``ledd_value``, 'LD x f' to
    ``ledd_factor``. A missing dose is filled from the first matching name rule,
    whose number is kept in ``rule``. The rule chain is evaluated once per row
    (its own projection) and the value and factor are read from its result.
    """
    d = _q(dose)
    given = d.isNotNull()
    ruled = df.withColumn("rule", F.when(given, F.lit(None).cast("bigint")).otherwise(ledd_rule(name, route, rules)))
    factor_text = F.regexp_extract(d, LD_FACTOR_PATTERN, 1)
    recorded_factor = F.when(factor_text != "", factor_text.try_cast("double"))
    out = ruled.withColumns(
        {
            "ledd_value": F.when(given, number_of(d)).otherwise(ledd_value("rule", daily_mg(), rules)),
            "ledd_factor": F.when(given, recorded_factor).otherwise(ledd_factor("rule", rules)),
        }
    )
    return out.select(*[c for c in out.columns if c != "rule"], "rule")


def clean_ledd(df: DataFrame, excluded=ANTICHOLINERGIC_TERMS, dates=("startdt", "stopdt")) -> DataFrame:
    """Drop excluded drugs, parse the dates and fill missing equivalent doses."""
    return equivalent_dose(parse_month_dates(exclude_terms(df, "ledtrt", excluded), dates))


def normalized_text(c) -> Column:
    """Stripped (tabs and line breaks included) and lower-cased text."""
    return F.lower(strip_ws(col_of(c)))


def _substrings(text: Column, lengths: Column) -> Column:
    """All substrings of ``text`` whose length is in ``lengths`` (an array of ints)."""
    return F.flatten(
        F.transform(
            lengths,
            lambda n: F.transform(
                F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(0))),
                lambda i: F.substring(text, i, n),
            ),
        )
    )


def build_code_map(texts: DataFrame, codes: DataFrame, lexicon: DataFrame, other_code: int = OTHER_CODE) -> DataFrame:
    """Classify each distinct normalised text (column ``text``) into a code.

    Tiers, first match wins: 1 equals an 'exact' term; 2 is a substring of a
    lower-cased code label other than 'Other' (code first in text order);
    3 equals a 'synonym' term (highest code); 4 contains a 'fragment' term
    (lowest code); 5 the fall-back code. Substring tests are equi-joins on
    generated substrings - of the (fixed, small) labels for tier 2 and of each
    text at the fragment lengths for tier 4 - so no pair of text and term is
    ever enumerated. Output: text, code, tier.
    """
    texts = texts.select("text").where(F.col("text").isNotNull() & (F.col("text") != "")).distinct()
    # Blanks around a fragment belong to it: "vit " is not in "vitiligo".
    term = F.when(F.col("tier") == "fragment", F.col("term")).otherwise(strip_ws("term"))
    lex = lexicon.select(F.lower(term).alias("term"), F.col("code").cast("bigint").alias("code"), "tier")

    def tier_rows(tier: int, srank: Column, nrank: Column, matched: DataFrame) -> DataFrame:
        return matched.select(
            "text", F.struct(F.lit(tier).alias("tier"), srank.alias("srank"), nrank.alias("nrank"), F.col("code")).alias("c")
        )

    exact = texts.join(lex.where(F.col("tier") == "exact").select(F.col("term").alias("text"), "code"), "text")
    labels = broadcast_if_small(codes).where(F.lower("label") != "other").select(
        F.col("code").cast("bigint").alias("code"), F.lower("label").alias("label")
    )
    label_subs = labels.select(
        "code", F.explode(_substrings(F.col("label"), F.sequence(F.lit(1), F.length("label")))).alias("text")
    ).distinct()
    in_label = texts.join(label_subs, "text")
    synonym = texts.join(lex.where(F.col("tier") == "synonym").select(F.col("term").alias("text"), "code"), "text")
    fragments = lex.where(F.col("tier") == "fragment").select(F.col("term").alias("frag"), "code")
    lengths = sorted({r[0] for r in fragments.select(F.length("frag")).distinct().collect() if r[0]})
    if lengths:
        pieces = texts.select("text", F.explode(F.array_distinct(_substrings(F.col("text"), F.array(*[F.lit(n) for n in lengths])))).alias("frag"))
        contains = pieces.join(fragments, "frag").select("text", "code")
    else:
        contains = texts.limit(0).select("text", F.lit(None).cast("bigint").alias("code"))

    empty = F.lit("")
    zero = F.lit(0).cast("bigint")
    candidates = reduce(
        DataFrame.unionByName,
        [
            tier_rows(1, empty, zero, exact),
            tier_rows(2, F.col("code").cast("string"), zero, in_label),
            tier_rows(3, empty, -F.col("code"), synonym),
            tier_rows(4, empty, F.col("code"), contains),
        ],
    )
    best = candidates.groupBy("text").agg(F.min("c").alias("c"))
    out = texts.join(best, "text", "left")
    return out.select(
        "text",
        F.coalesce(F.col("c.code"), F.lit(other_code).cast("bigint")).alias("code"),
        F.coalesce(F.col("c.tier"), F.lit(5)).cast("bigint").alias("tier"),
    )


def uncoded_texts(df: DataFrame, code: str = "cmindc", text: str = "cmindc_text") -> DataFrame:
    """Normalised indication texts of rows without a code, as column ``text``."""
    return df.where(_q(code).isNull()).select(normalized_text(text).alias("text"))


def apply_code_map(
    df: DataFrame,
    code_map: DataFrame,
    codes: DataFrame,
    code: str = "cmindc",
    text: str = "cmindc_text",
    drug: str = "cmtrt",
    no_text=NO_TEXT_INDICATION,
    other_code: int = OTHER_CODE,
) -> DataFrame:
    """Fill a missing code from the text (or, without text, from the exact drug
    name) and rewrite the text as the code's label ('UNKNOWN' if unlisted)."""
    key = normalized_text(text)
    lookup = F.when(_q(code).isNull() & ~is_blank(text), key)
    tagged = df.withColumn("__text", spread_null_key(lookup, [_q(c) for c in df.columns]))
    mapped = tagged.join(
        code_map.select(F.col("text").alias("__text"), F.col("code").alias("__mapped")), "__text", "left"
    )
    fallback = F.coalesce(F.try_element_at(literal_map(no_text), _q(drug)), F.lit(other_code)).cast("bigint")
    filled = F.coalesce(
        _q(code).cast("bigint"),
        F.when(is_blank(text), F.when(_q(drug).isNotNull(), fallback).otherwise(F.lit(other_code).cast("bigint"))),
        F.col("__mapped"),
    )
    mapped = mapped.withColumn(code, filled).drop("__text", "__mapped")
    labels = broadcast_if_small(codes).select(F.col("code").cast("bigint").alias("__code"), F.col("label").alias("__label"))
    out = mapped.join(labels, mapped[code] == labels["__code"], "left")
    return out.withColumn(text, F.coalesce(F.col("__label"), F.lit(UNKNOWN_LABEL))).drop("__code", "__label")
