"""Rendering values as text and reading numbers out of text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType

# Optionally signed integer, surrounded by optional white space.
INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*$"
# Optionally signed decimal or exponent number, surrounded by optional white space.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# Tokens that exports use for a missing value (compared after stripping white space).
NULL_TOKENS = ("", "NA", "N/A", "nan", "NaN")


def col_of(c) -> Column:
    return F.col(f"`{c}`") if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing white space, tabs and line breaks included."""
    return F.regexp_replace(col_of(c), r"^\s+|\s+$", "")


def is_blank(c) -> Column:
    """True when the text is null or only white space."""
    c = col_of(c)
    return c.isNull() | F.regexp_like(c, F.lit(r"^\s*$"))


def _plain_decimal(c: Column, scale: int) -> Column:
    """Decimal digits of a double without exponent and without trailing zeros
    (keeping one digit after the point)."""
    digits = F.regexp_replace(c.try_cast(f"decimal(38,{scale})").cast("string"), "0+$", "")
    return F.regexp_replace(digits, r"\.$", ".0")


def double_text(c) -> Column:
    """A double in shortest round-trip form: plain decimals from 1e-4 up to 1e16
    (47.4, 0.0005, 10000000.0), otherwise a mantissa with a signed two-digit
    exponent (1.5e-10, 1e+20); NaN is null."""
    c = col_of(c)
    spark_text = c.cast("string")
    size = F.abs(c)
    parts = r"^(-?[0-9.]+)E(-?)([0-9]+)$"
    mantissa = F.regexp_replace(F.regexp_extract(spark_text, parts, 1), r"\.0$", "")
    sign = F.when(F.regexp_extract(spark_text, parts, 2) == "-", F.lit("-")).otherwise(F.lit("+"))
    exponent = F.lpad(F.regexp_extract(spark_text, parts, 3), 2, "0")
    scientific = F.concat(mantissa, F.lit("e"), sign, exponent)
    return (
        F.when(F.isnan(c), F.lit(None).cast("string"))
        .when(~spark_text.contains("E"), spark_text)
        .when((size >= 1e-4) & (size < 1e-3), _plain_decimal(c, 37))
        .when((size >= 1e7) & (size < 1e16), _plain_decimal(c, 10))
        .otherwise(scientific)
    )


def to_text(c, dtype: DataType | None = None) -> Column:
    """Render a value as text: integers without '.0', doubles in shortest form, NaN as null."""
    c = col_of(c)
    if isinstance(dtype, (DoubleType, FloatType)):
        return double_text(c)
    return c.cast("string")


def number_of(c) -> Column:
    """The text as a double if it is a decimal or exponent number, else null."""
    c = col_of(c)
    return F.when(F.regexp_like(c, F.lit(NUMBER_PATTERN)), strip_ws(c).try_cast("double"))


def null_token_to_null(c, tokens=NULL_TOKENS) -> Column:
    """Null when the stripped text is one of the missing-value tokens."""
    c = col_of(c)
    return F.when(strip_ws(c).isin(list(tokens)), F.lit(None)).otherwise(c)


def first_token_number(c) -> Column:
    """The text before the first '|' of a conflict cell, stripped, as a number."""
    return number_of(F.substring_index(col_of(c), "|", 1))


def first_token(c) -> Column:
    """The text before the first '|' of a conflict cell."""
    return F.substring_index(col_of(c), "|", 1)
