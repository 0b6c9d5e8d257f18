"""JSON handling on Spark's Variant type.

Payloads are stored as text.  They are parsed once per query with
``try_parse_json`` and read with ``try_variant_get``, so a malformed payload or
a path that does not exist yields SQL null instead of failing the job.  All of
this stays in the JVM and inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(text) -> Column:
    """Lenient parse: SQL null for text that is not JSON."""
    return F.try_parse_json(text)


def is_strict_json(text) -> Column:
    """True when ``text`` is exactly one complete JSON value.

    The parser rejects NaN, Infinity, repeated object keys and truncated input,
    but stops reading after the first complete value.  So the text must be the
    only element of an array around it and the only member of an object around
    it: no tail closes both.  Null or empty text is false, never null.
    """
    array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    member = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    n = F.array_size(F.try_variant_get(array, "$", "array<variant>"))
    return F.coalesce((n == 1) & member.isNotNull(), F.lit(False))


def json_kind(text) -> Column:
    """Top-level JSON type of text already known to be valid JSON.

    The first non-blank character of a valid JSON text decides its type.
    """
    first = F.regexp_extract(text, r"^\s*(\S)", 1)
    return (
        F.when(first == "{", "object")
        .when(first == "[", "array")
        .when(first == '"', "string")
        .when(first.isin("t", "f"), "boolean")
        .when(first == "n", "null")
        .otherwise("number")
    )


def get(v, path: str, type_: str = "variant") -> Column:
    """Value at ``path`` cast to ``type_``; null when missing or not castable."""
    return F.try_variant_get(v, path, type_)


def array_at(v, path: str) -> Column:
    """The array at ``path`` as ``array<variant>``; null when absent or not an array."""
    return F.try_variant_get(v, path, "array<variant>")


def is_json_null(v) -> Column:
    """True for a JSON null, false for SQL null or any other value."""
    return F.coalesce(F.is_variant_null(v), F.lit(False))


def is_json_number(v) -> Column:
    """True when the variant holds a JSON number."""
    t = F.schema_of_variant(v)
    return F.coalesce(t.isin("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT") | t.startswith("DECIMAL"), F.lit(False))


def serialize(v, replace_none: bool = False) -> Column:
    """Variant back to JSON text; optionally replace every ``None`` by ``NULL``.

    The replacement is purely textual and also rewrites words that contain
    ``None``; it is off by default for that reason.
    """
    text = F.to_json(v)
    if replace_none:
        text = F.replace(text, F.lit("None"), F.lit("NULL"))
    return text
