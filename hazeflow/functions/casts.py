"""Numeric casts of JSON values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough for any population, precise enough that rounding sees the fraction.
EXACT_DECIMAL = "decimal(38,9)"


def exact_number(v) -> Column:
    """A JSON number as an exact decimal; null for JSON null, text or absence."""
    return F.try_variant_get(v, "$", EXACT_DECIMAL)


def round_half_away(dec) -> Column:
    """Round a decimal half away from zero to a whole ``bigint`` (60.5 -> 61)."""
    return F.round(dec, 0).cast("long")


def as_double(v) -> Column:
    """A JSON number as a 64-bit double; null for JSON null, text or absence."""
    return F.try_variant_get(v, "$", "double")
