"""Lateral expansion of JSON payloads into rows.

Each payload is parsed once; the array at a path is read as
``array<variant>`` and expanded with ``posexplode``.  The expansion is inner:
a payload whose array is missing, empty, null or not an array gives no row,
while an element whose value is JSON null keeps its row.  Expansion is a
narrow ``Generate`` operator: no shuffle, parent columns carried along.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeflow.functions import json as J

OBSERVATIONS_PATH = "$[1]"
RESULTS_PATH = "$.results"


def flatten_array(df: DataFrame, payload_col: str, path: str, keep: list[str],
                  pos: str = "pos", elem: str = "elem") -> DataFrame:
    """One row per element of the array at ``path`` of the JSON text in ``payload_col``.

    ``keep`` lists the parent columns carried to every element row.
    """
    arr = J.array_at(J.parse(F.col(payload_col)), path)
    return df.select(*keep, F.posexplode(arr).alias(pos, elem))


def observations(df: DataFrame, keep: list[str], payload_col: str = "raw_data") -> DataFrame:
    """Indicator observations: elements of the payload's second top-level item.

    Adds ``pos``, ``year_text`` (the observation's ``date`` without quotes),
    ``value`` (the raw JSON value, a variant) and ``iso3``.
    """
    obs = flatten_array(df, payload_col, OBSERVATIONS_PATH, keep)
    return obs.select(
        *keep, "pos",
        J.get("elem", "$.date", "string").alias("year_text"),
        J.get("elem", "$.value").alias("value"),
        J.get("elem", "$.countryiso3code", "string").alias("iso3"),
    )


def readings(df: DataFrame, keep: list[str], payload_col: str = "raw_data") -> DataFrame:
    """Air readings: elements of the payload's ``results`` array.

    Adds ``pos``, ``value`` as double, ``summary`` as ``map<string,double>``
    (null when missing or JSON null) and ``parameter`` (the parameter name).
    """
    rs = flatten_array(df, payload_col, RESULTS_PATH, keep)
    return rs.select(
        *keep, "pos",
        J.get("elem", "$.value", "double").alias("value"),
        J.get("elem", "$.summary", "map<string,double>").alias("summary"),
        J.get("elem", "$.parameter.name", "string").alias("parameter"),
    )


def summary_members(readings_df: DataFrame, keep: list[str]) -> DataFrame:
    """Unpivot each reading's summary into one ``(stat, stat_value)`` row per member.

    The statistic names are data, not columns, so this is an explode of a map.
    A member whose value is JSON null keeps its row with a null value.
    """
    return readings_df.select(*keep, F.explode("summary").alias("stat", "stat_value"))


def canonical_summary(summary_col="summary"):
    """A groupable, order-independent form of a summary map.

    Maps cannot be grouped; an array of ``(key, value)`` entries sorted by key
    can.  Values were already read as doubles, so ``30.5``, ``30.50`` and
    ``3.05e1`` compare equal.
    """
    return F.array_sort(F.map_entries(F.col(summary_col)))
