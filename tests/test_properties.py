"""Property tests: summary grouping ignores key order and number spelling."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from hazeflow.plans import marts as M
from hazeflow.sources import raw as R

from .fixtures import raw_frame

D = dt.date(2025, 3, 1)
STATS = ["min", "q02", "q25", "median", "q75", "q98", "max", "avg", "sd", "Avg"]


def spell(x: float, style: int) -> str:
    """Three JSON spellings of one number (payloads here are made up for the test)."""
    if style == 0:
        return repr(x)
    if style == 1:
        return f"{x:.6f}"
    return f"{x:e}"


summaries = st.dictionaries(st.sampled_from(STATS),
                            st.one_of(st.none(), st.integers(-500, 500).map(lambda i: i / 4)),
                            min_size=1, max_size=6)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(summary=summaries, values=st.lists(st.integers(0, 400).map(lambda i: i / 8), min_size=1, max_size=4),
       data=st.data())
def test_equal_summaries_collapse(spark, summary, values, data):
    rows = []
    for i, v in enumerate(values):
        keys = data.draw(st.permutations(list(summary)))
        style = data.draw(st.integers(0, 2))
        body = ",".join(f'"{k}":' + ("null" if summary[k] is None else spell(summary[k], style)) for k in keys)
        payload = '{"results":[{"value":' + spell(v, style) + ',"summary":{' + body + "}}]}"
        rows.append((i + 1, "openaq", "air pollution measurement", D.isoformat(), payload))
    stats = M.air_statistics(R.stage_air(raw_frame(spark, rows), D), D).collect()
    # one group: one row per statistic, all carrying the smallest reading value
    assert len(stats) == len(summary)
    assert {r["key"]: r["value"] for r in stats} == summary
    assert {r["air_value"] for r in stats} == {min(values)}
