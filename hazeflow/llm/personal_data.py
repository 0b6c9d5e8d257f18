"""Finds and masks personal data with regular expressions, checksums and context words.

An expression proposes spans, a validator confirms them, and words shortly before a span
raise its score.  Everything is a column expression, so no row leaves the JVM.

The expressions match what their plain forms in the comments match; the look-behinds and
possessive repeats only keep the time linear in the length of a text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeflow.llm.places import placed

NEAR = 40  # characters before a span in which context words count
SPANS = "array<struct<start: bigint, end: bigint, kind: string, score: double>>"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def is_card(match: Column) -> Column:
    return F.length(digits(match)).between(14, 19) & F.call_function("luhn_check", digits(match))


def is_iban(match: Column) -> Column:
    """The country's letters and check digits go behind the rest; as a number, it leaves 1 modulo 97."""
    plain = F.regexp_replace(match, " ", "")
    moved = F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4))
    value = lambda c: F.when(c >= "A", F.ascii(c) - 55).otherwise(F.ascii(c) - 48)
    rest = F.aggregate(F.split(moved, ""), F.lit(0), lambda n, c: F.when(c == "", n).otherwise(
        (n * F.when(c >= "A", 100).otherwise(10) + value(c)) % 97))
    return rest == 1


@dataclass(frozen=True)
class Kind:
    name: str
    pattern: str
    hint: str  # a text without this has no match
    valid: Callable[[Column], Column]
    context: str
    score: float


KINDS = (
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@",
         lambda m: F.lit(True), "mail|contact|write", 0.8),
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+), no part above 255
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", ".",
         lambda m: m.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"), "ip|address|host|server|login", 0.6),
    # [0-9]([ -]?[0-9])+, 14 to 19 digits
    Kind("card", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,}+", "",
         is_card, "card|credit|visa|pay", 0.7),
    # \+[0-9][ ().0-9-]+[0-9], 10 to 15 digits
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", "+",
         lambda m: F.length(digits(m)).between(10, 15), "phone|tel|call|mobile|fax", 0.7),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])", "",
         is_iban, "iban|account|bank|transfer", 0.9),
)
BASE = tuple(k.name for k in KINDS[:4])


def matches(text: Column, kind: Kind) -> Column:
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    return F.when(text.contains(kind.hint), found) if kind.hint else found


def around(text: Column, kind: Kind, found: Column) -> Column:
    """What stands before, between and behind the matches; null without any."""
    return F.when(F.size(found) > 0, F.split(text, kind.pattern, -1))


def valid_spans(found: Column, gaps: Column, kind: Kind) -> Column:
    """The confirmed matches with their places, counted in characters, and scores."""
    def span(place: Column) -> Column:
        near = F.lower(F.right(place["gap"], F.lit(NEAR))).rlike(kind.context)
        return F.struct(place["start"].alias("start"), place["end"].alias("end"), F.lit(kind.name).alias("kind"),
                        (F.lit(kind.score) + F.when(near, 0.1).otherwise(0.0)).alias("score"))

    valid = F.filter(placed(found, gaps), lambda place: kind.valid(place["match"]))
    return F.when(F.size(found) > 0, F.transform(valid, span)).otherwise(F.array().cast(SPANS))


def find_personal_data(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Personal data in each document: ``row`` (its columns) and ``spans``.

    A span has the first character, the end, the kind and a score; matches of one kind never
    overlap.  Spans are in order of start, then of ``KINDS``.  A null text has none; repeated
    rows are judged each.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in keep]) if keep else F.struct("*")
    rows = docs.select(row.alias("row"), F.coalesce(docs[text].cast("string"), F.lit("")).alias("text"))
    rows = rows.select("*", *[matches(F.col("text"), k).alias(k.name) for k in KINDS])
    rows = rows.select("*", *[around(F.col("text"), k, F.col(k.name)).alias(f"{k.name}_gaps") for k in KINDS])
    spans = F.concat(*[valid_spans(F.col(k.name), F.col(f"{k.name}_gaps"), k) for k in KINDS])
    place = {k.name: i for i, k in enumerate(KINDS)}
    order = lambda s: F.struct(s["start"], F.element_at(
        F.create_map(*[F.lit(x) for pair in place.items() for x in pair]), s["kind"]))
    compare = lambda a, b: F.when(order(a) < order(b), -1).when(order(a) > order(b), 1).otherwise(0)
    return rows.select("row", spans.alias("spans")).withColumn(
        "spans", F.when(F.size("spans") > 1, F.array_sort("spans", compare)).otherwise(F.col("spans")))


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the kind's name in brackets in place of every confirmed span.

    Kinds are masked one after another, each in what the one before left.  A null text stays
    null, and all other columns stay as they are.
    """
    rows = docs.select(F.struct("*").alias("row"), docs[text].cast("string").alias("text"))
    for kind in sorted(KINDS, key=lambda k: ("email", "iban", "phone", "card", "ip").index(k.name)):
        rows = rows.withColumn("found", matches(F.col("text"), kind))
        rows = rows.withColumn("gaps", around(F.col("text"), kind, F.col("found")))
        masks = F.transform("found", lambda m: F.when(kind.valid(m), f"[{kind.name.upper()}]").otherwise(m))
        parts = F.zip_with("gaps", masks, lambda gap, mask: F.concat(gap, F.coalesce(mask, F.lit(""))))
        rows = rows.select("row", F.when(F.size("found") > 0, F.array_join(parts, "")).otherwise(F.col("text")).alias("text"))
    return rows.select(*[F.col("text").alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns])


def number(kind: str) -> Column:
    """How many spans are of one kind."""
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")


def document_personal_data(spark, folder: str) -> DataFrame:
    """Personal data in every document in ``folder``, as counts and places by kind."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"), keep=["doc_id"])
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE))
    written = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    return found.select(
        "row.doc_id",
        *[number(kind).alias(f"n_{kind}") for kind in BASE],
        F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"),
        F.array_max("spans.score").alias("score"))
