"""Merging spans of time or of whole numbers that lie close together."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 20  # a bucket holds this power of two of whole numbers


def merge_spans(spans: DataFrame, by: list[str], reach: Callable[[Column], Column], sums: tuple[str, ...] = ()) -> DataFrame:
    """Spans ``first`` to ``last`` joined with those that begin at or before ``reach`` of their end.

    Spans of different ``by`` are kept apart, and the columns in ``sums`` are added up.
    """
    order = Window.partitionBy(*by).orderBy("first", "last")
    before = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("first") > reach(before), F.lit(True)).cast("int")
    numbered = spans.withColumn("begins", begins).withColumn("span", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*by, "span").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), *[F.sum(c).alias(c) for c in sums]).drop("span")


def bucket_of(number: str | Column) -> Column:
    return F.shiftright(number, BUCKET_BITS)


def merge_in_buckets(runs: DataFrame, sums: tuple[str, ...] = ()) -> DataFrame:
    """Runs of whole numbers (``bucket``, ``first``, ``last``), joined where they touch or overlap in a bucket."""
    return merge_spans(runs, ["bucket"], lambda last: last + 1, sums)


def join_buckets(runs: DataFrame, sums: tuple[str, ...] = ()) -> DataFrame:
    """Runs merged in buckets, joined across them.

    Only runs that reach a bucket's edge can go on in the next one: two a bucket at most, so one
    task can join them.
    """
    columns = ["first", "last", *sums]
    edge = (bucket_of(F.col("first") - 1) != F.col("bucket")) | (bucket_of(F.col("last") + 1) != F.col("bucket"))
    joined = merge_spans(runs.where(edge).withColumn("all", F.lit(0)), ["all"], lambda last: last + 1, sums)
    return runs.where(~edge).select(*columns).unionAll(joined.select(*columns))


def outside_runs(rows: DataFrame, number: str, runs: DataFrame) -> DataFrame:
    """Rows whose ``number`` lies in none of the runs merged in buckets; rows without one stay."""
    found = rows[number]
    return rows.join(runs, (bucket_of(found) == runs["bucket"]) & found.between(runs["first"], runs["last"]), "left_anti")
