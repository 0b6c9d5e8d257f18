"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeflow.session import checkpoint_dir


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, without its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest number reachable from each number: ``node``, ``component``.

    ``links`` has the columns ``a`` and ``b``; links of a number with itself are ignored, and
    numbers without other links are left out.  Every step hangs larger neighbours on the
    smallest one, first those above a number and then those below it, until all hang on the
    smallest of their component; that takes few steps, also for long chains, and no step makes
    more links than it reads.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = stored(links)
    while not are_stars(links):
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        # larger neighbours of each number go to its smallest neighbour or itself
        links = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        # smaller neighbours and the number itself go to the smallest one
        links = links.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("b").alias("a"), F.col("m").alias("b")), F.struct("a", F.col("m").alias("b")))).alias("x")) \
            .select("x.*").where("a <> b").distinct()
        links = stored(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))


def are_stars(links: DataFrame) -> bool:
    """Every ``a`` has one link, to a ``b`` that hangs on nothing itself."""
    ends = links.select(F.explode(F.array(
        F.struct(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")),
        F.struct(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))).alias("x")).select("x.*")
    both = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return both.where("up > 1 or (up = 1 and down = 1)").isEmpty()
