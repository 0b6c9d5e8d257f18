"""Places of a pattern's matches in a text, as plain column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 256  # numbers added up in one array


def running_totals(numbers: Column) -> Column:
    """The sum of an array's numbers up to each of them; an empty array for an empty one.

    Each step of a fold copies what it extends.  So the numbers are added up in blocks, and the
    blocks' sums then; the time stays nearly linear in the length of the array.
    """
    last = lambda array: F.coalesce(F.get(array, F.size(array) - 1), F.lit(0).cast("bigint"))
    extend = lambda done, n: F.concat(done, F.array(last(done) + n))
    none = F.array().cast("array<bigint>")

    def totals(whole: Column) -> Column:
        count = F.ceil(F.size(whole) / BLOCK).cast("int")
        blocks = F.transform(F.slice(F.sequence(F.lit(0), count), F.lit(1), count), lambda i: F.aggregate(
            F.slice(whole, i * BLOCK + 1, F.lit(BLOCK)), none, extend))
        return once(blocks, lambda b: F.flatten(F.zip_with(
            b, F.aggregate(b, none, lambda done, block: extend(done, last(block))),
            lambda block, upto: F.transform(block, lambda n: n + upto - last(block)))))

    return once(numbers, totals)


def once(value: Column, use) -> Column:
    """``use(value)``, with the value computed a single time however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def placed(found: Column, gaps: Column) -> Column:
    """Matches with the text before each and their places: structs of ``match``, ``gap``, ``start`` and ``end``.

    ``found`` are a text's matches and ``gaps`` what stands before, between and behind them;
    places are counted in characters.
    """
    pairs = F.zip_with(found, F.slice(gaps, F.lit(1), F.size(found)), lambda m, g: F.struct(m.alias("match"), g.alias("gap")))
    return once(pairs, lambda p: F.zip_with(
        p, running_totals(F.transform(p, lambda x: (F.length(x["gap"]) + F.length(x["match"])).cast("bigint"))),
        lambda x, end: F.struct(x["match"].alias("match"), x["gap"].alias("gap"),
                                (end - F.length(x["match"])).alias("start"), end.alias("end"))))
