"""The pm25 forecast judged on held-out days of the sample data."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
from pyspark.sql import functions as F

from hazeflow.plans import reports as RP
from hazeflow.sources import raw as R
from hazeflow.sources.tables import read_table

from .conftest import data_dir


def test_forecast_beats_last_value_on_held_out_days(spark):
    folder = data_dir("sf0.1")
    raw = R.raw_scan(spark, os.path.join(folder, "data_source.parquet"))
    req, sensors = read_table(spark, folder, "fetch_requests"), read_table(spark, folder, "sensors")
    daily = RP.sensor_daily_series(raw, req).toPandas().set_index(["sensor_id", "pull_date"])["daily_value"]
    errors, naive = [], []
    for cut in [dt.date(2025, 9, 1), dt.date(2025, 11, 1), dt.date(2026, 1, 15), dt.date(2026, 3, 1)]:
        f = RP.air_value_forecast(raw.where(F.col("pull_date") < F.lit(cut)), req, sensors).toPandas()
        for r in f.itertuples():
            actual = daily.get((r.sensor_id, r.forecast_date))
            last = daily.get((r.sensor_id, r.last_date))
            if actual is not None and not pd.isna(actual) and last is not None:
                errors.append(abs(r.forecast_value - actual))
                naive.append(abs(last - actual))
    assert len(errors) >= 10
    assert sum(errors) / len(errors) < sum(naive) / len(naive)
