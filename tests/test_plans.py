"""Physical plans: pruning, shuffle contents, and no Python in the transforms."""

from __future__ import annotations

import datetime as dt
import os
import random
import re

from hazeflow.plans import marts as M
from hazeflow.plans import reports as RP
from hazeflow.sources import raw as R

from .fixtures import GOLDEN, raw_frame, write_raw

D = dt.date(2025, 2, 21)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_staging_prunes_partitions(spark, tmp):
    path = write_raw(spark, os.path.join(tmp, "data_source"))
    staged = R.stage_air(R.raw_scan(spark, path), D)
    plan = plan_of(staged)
    pf = re.search(r"PartitionFilters: \[([^\]]*)\]", plan).group(1)
    assert "name" in pf and "pull_date" in pf
    assert "= openaq" in pf and "(pull_date" in pf


def test_payloads_never_shuffled_as_keys(spark):
    raw = raw_frame(spark)
    for df in [RP.repeated_pull_summary(raw), RP.raw_duplicate_payloads(raw)]:
        plan = re.sub(r"md5\(cast\(raw_data#\d+ as binary\)\)", "digest", plan_of(df))
        for part in re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan):
            assert "raw_data" not in part


def test_no_python_in_transforms(spark):
    raw = raw_frame(spark)
    for df in [M.air_quality_history(raw), M.fact_urban_expansion(R.stage_indicators(raw, D)),
               RP.latest_indicator_values(raw), RP.payload_error_report(raw), RP.late_row_report(raw)]:
        plan = plan_of(df)
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_air_history_single_exchange(spark):
    assert plan_of(M.air_quality_history(raw_frame(spark))).count("Exchange") == 1


def _fact_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_repeated_pulls_and_row_order_leave_marts_unchanged(spark):
    """Storing every pull again under new ids, in shuffled order, changes no mart row."""
    rng = random.Random(7)
    again = [(rid + 100,) + row[1:] for rid, *_ in GOLDEN for row in [next(r for r in GOLDEN if r[0] == rid)]]
    rows = list(GOLDEN) + again
    rng.shuffle(rows)
    base, doubled = raw_frame(spark), raw_frame(spark, rows).repartition(3)
    assert _fact_rows(M.fact_urban_expansion(R.stage_indicators(base, D))) == \
        _fact_rows(M.fact_urban_expansion(R.stage_indicators(doubled, D)))
    assert _fact_rows(M.air_quality_history(base)) == _fact_rows(M.air_quality_history(doubled))


def test_late_rows_across_blocks(spark, sf001):
    """With tiny id blocks the prefix over block maxima must give the same rows
    as one running maximum over all ids."""
    from hazeflow.plans import sql as oracle_sql
    from .conftest import assert_same_rows

    raw = R.raw_scan(spark, os.path.join(sf001, "data_source.parquet"))
    for block in (1, 7, 100):
        assert_same_rows(RP.late_row_report(raw, block_size=block), sf001, oracle_sql.query("late_row_report"))


def test_hot_copies_change_no_fact_and_are_counted(spark):
    """One stored response repeated until it is over a third of all rows."""
    hot = next(r for r in GOLDEN if r[0] == 13)
    copies = [(1000 + i,) + hot[1:] for i in range(20)]
    base, skewed = raw_frame(spark), raw_frame(spark, list(GOLDEN) + copies).repartition(4)
    assert len(copies) + 1 > (len(GOLDEN) + len(copies)) / 3
    assert _fact_rows(M.air_quality_history(base)) == _fact_rows(M.air_quality_history(skewed))
    groups = {r["first_id"]: r["n_rows"] for r in RP.raw_duplicate_payloads(skewed).collect()}
    assert groups == {13: 21}
    pulls = {(r["endpoint"], r["pull_date"]): r for r in RP.repeated_pull_summary(skewed).collect()}
    air_day = pulls[("https://x.invalid/air pollution measurement", D)]
    # rows 13, 14, 15 and 17 share the endpoint and day; with the copies of 13, four distinct texts
    assert (air_day["n_pulls"], air_day["n_distinct_payloads"]) == (24, 4)
