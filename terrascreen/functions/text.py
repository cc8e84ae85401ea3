"""Column expressions for the text rules the jobs share.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and run on the executors.
"""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A plain decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent. Spark's own cast also accepts forms such
# as "NaN", "138d" or "1_000" in other engines, so the text is checked first.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Miles per metre, as the proximity job rounds it.
MILES_PER_METRE = 0.000621371

# Labels used when a county or state is missing.
UNKNOWN_COUNTY = "Unknown"
UNKNOWN_STATE = "XX"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_plain_decimal(col: Column | str) -> Column:
    """True when the trimmed text is a plain decimal number; null stays null."""
    return F.trim(_c(col)).rlike(PLAIN_DECIMAL)


def coerce_numeric(col: Column | str) -> Column:
    """Trimmed text as a double when it is a plain decimal number, else null."""
    t = F.trim(_c(col))
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def nan_to_null(col: Column | str) -> Column:
    """A double column with NaN turned into null."""
    c = _c(col)
    return F.when(~F.isnan(c), c)


def meters_to_miles(col: Column | str) -> Column:
    return _c(col) * F.lit(MILES_PER_METRE)


def normalize_owner(col: Column | str) -> Column:
    """Owner trimmed, inner white space collapsed to one space, upper-cased.

    Blank owners become null so that they never count as a name.
    """
    s = F.upper(F.regexp_replace(F.trim(F.regexp_replace(_c(col), r"\s+", " ")), r"\s+", " "))
    return F.when(s != "", s)


def blank_to_default(col: Column | str, default: str) -> Column:
    """Null or empty text replaced by ``default``; other values untouched."""
    c = _c(col)
    return F.when(c.isNull() | (c == ""), F.lit(default)).otherwise(c)


def county_label(col: Column | str) -> Column:
    return blank_to_default(col, UNKNOWN_COUNTY)


def state_label(col: Column | str) -> Column:
    return blank_to_default(col, UNKNOWN_STATE)


def normalize_county_id(col: Column | str) -> Column:
    """Keep only ASCII digits, left-pad with zeros to at least five.

    No digit (or null) gives ``00000``; longer codes are never truncated.
    """
    digits = F.regexp_replace(F.coalesce(_c(col).cast("string"), F.lit("")), "[^0-9]", "")
    return F.when(digits == "", F.lit("00000")).otherwise(
        F.lpad(digits, F.greatest(F.length(digits), F.lit(5)), "0")
    )


def split_list(col: Column | str, sep: str = ";") -> Column:
    """Split on ``sep``, trim each part and drop blanks; null gives an empty list."""
    parts = F.split(F.coalesce(_c(col), F.lit("")), sep)
    return F.filter(F.transform(parts, lambda p: F.trim(p)), lambda p: p != "")


def crm_group_title(county: Column, state: Column, run_date: Column) -> Column:
    """``<county> County, <state>: <yyyy-MM-dd>`` with the missing-value labels."""
    return F.concat(
        county_label(county), F.lit(" County, "), state_label(state), F.lit(": "),
        F.date_format(run_date, "yyyy-MM-dd"),
    )


def county_export_path(county: Column, state: Column) -> Column:
    """``<ST>/<county> <ST>/<county>Co<ST>.gpkg`` with path separators removed."""
    c = F.regexp_replace(county_label(county), r"[/\\]", "")
    s = F.regexp_replace(state_label(state), r"[/\\]", "")
    return F.concat(s, F.lit("/"), c, F.lit(" "), s, F.lit("/"), c, F.lit("Co"), s, F.lit(".gpkg"))


def python_float_text(col: Column | str) -> Column:
    """A double printed as the shortest text that reads back the same.

    Plain decimals for magnitudes in [1e-4, 1e16) (``138.0``, ``10000000.0``),
    exponent form otherwise (``1.5e-05``). Java 17's ``Double.toString`` is not
    always shortest, so this one formatter runs as an Arrow-batched pandas UDF.
    """
    return _float_repr(_c(col).cast("double"))


@F.pandas_udf(T.StringType())
def _float_repr(values: pd.Series) -> pd.Series:
    return pd.Series([None if pd.isna(v) else repr(float(v)) for v in values], dtype=object)
