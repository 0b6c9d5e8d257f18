"""Running totals against Python's own."""

from itertools import accumulate

from hazeflow.llm.places import running_totals


def test_running_totals(spark):
    arrays = [[], [5], list(range(255)), list(range(256)), [1] * 257, [3, 0, 7] * 900]
    rows = spark.createDataFrame([(a,) for a in arrays], "numbers array<bigint>")
    found = rows.select("numbers", running_totals(rows["numbers"]).alias("totals")).collect()
    assert len(found) == len(arrays)
    assert all(r["totals"] == list(accumulate(r["numbers"])) for r in found)
