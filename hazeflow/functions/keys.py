"""Deterministic surrogate keys.

A key is the lower-case hex MD5 of its parts written as text and joined by
``-``; a null part is written as a fixed sentinel so that a null and an empty
string hash differently.  Facts and dimensions hash the same text on each side,
so a fact never needs to join its dimension to obtain the key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands in for a null part of a key.
NULL_SENTINEL = "_dbt_utils_surrogate_key_null_"

# Literal location and pollutant the single-country facts are keyed to.
DEFAULT_COUNTRY = "indonesia"
DEFAULT_CAPITAL = "jakarta"
DEFAULT_PARAMETER = "pm25"
DEFAULT_UNITS = "µg/m³"  # micro sign and superscript three
AIR_SOURCE = "openaq"
INDICATOR_SOURCE = "world bank"


def _as_column(part) -> Column:
    """A Column as is; a string names a column."""
    return part if isinstance(part, Column) else F.col(part)


def surrogate_key(*parts) -> Column:
    """MD5 key over columns or literals.

    ``parts`` are Columns or column names; wrap a literal in ``F.lit``.
    Every part is cast to text; nulls become the sentinel.
    """
    cols = [F.coalesce(_as_column(p).cast("string"), F.lit(NULL_SENTINEL)) for p in parts]
    return F.md5(F.concat_ws("-", *cols))


def date_key(date_col) -> Column:
    """Key of a calendar day: parts written without padding, e.g. ``2025-2-21``."""
    d = _as_column(date_col)
    return surrogate_key(F.year(d), F.month(d), F.dayofmonth(d))


def year_date_key(year_text) -> Column:
    """Key of the first of January of a year given as text."""
    return surrogate_key(_as_column(year_text), F.lit("1"), F.lit("1"))


def source_key(name: str) -> Column:
    return surrogate_key(F.lit(name))


def location_key(country=DEFAULT_COUNTRY, capital=DEFAULT_CAPITAL) -> Column:
    c = country if isinstance(country, Column) else F.lit(country)
    k = capital if isinstance(capital, Column) else F.lit(capital)
    return surrogate_key(c, k)


def parameter_key(name=DEFAULT_PARAMETER, units=DEFAULT_UNITS) -> Column:
    n = name if isinstance(name, Column) else F.lit(name)
    u = units if isinstance(units, Column) else F.lit(units)
    return surrogate_key(n, u)
