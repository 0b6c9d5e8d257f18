"""Each job with a DuckDB statement of its result gives the same rows.

Run on the sf0.01 sample and, when present, on the ``odd`` sample, whose
tables repeat rows and keys and hold nulls.
"""

from __future__ import annotations

import inspect
import os
import tempfile

import pytest

from hazeflow.plans import jobs
from hazeflow.plans import sql as oracle_sql

from .conftest import assert_same_rows, data_dir

NAMES = sorted(oracle_sql.all_queries())


def run_job(spark, name, folder):
    """Run a job; jobs that must store their result get a fresh folder."""
    fn = getattr(jobs, name)
    params = inspect.signature(fn).parameters
    kwargs = {}
    for p in ("warehouse", "target"):
        if p in params and params[p].default is inspect.Parameter.empty:
            kwargs[p] = os.path.join(tempfile.mkdtemp(prefix="hazeflow-oracle-"), p)
    return fn(spark, folder, **kwargs)


@pytest.mark.parametrize("name", NAMES)
def test_matches_oracle(spark, sf001, name):
    df = run_job(spark, name, sf001)
    assert_same_rows(df, sf001, oracle_sql.query(name))


@pytest.mark.parametrize("name", NAMES)
def test_matches_oracle_on_odd_rows(spark, name):
    folder = data_dir("odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd sample")
    df = run_job(spark, name, folder)
    assert_same_rows(df, folder, oracle_sql.query(name))
