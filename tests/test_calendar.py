"""Date spine, attributes and the 4-5-4 fiscal calendar."""

from __future__ import annotations

import datetime as dt

from hazeflow.operators import calendar as CAL
from hazeflow.plans import marts as M


def test_default_spine(spark):
    days = CAL.date_spine(spark)
    agg = days.agg({"date_day": "max"}).first()[0]
    assert days.count() == 9864
    assert agg == dt.date(2025, 12, 31)


def test_spine_widens_and_empty(spark):
    cover = spark.createDataFrame([(dt.date(2026, 3, 24),), (None,)], "pull_date date")
    days = CAL.date_spine(spark, cover=cover)
    assert days.agg({"date_day": "max"}).first()[0] == dt.date(2026, 3, 24)
    assert CAL.date_spine(spark, dt.date(2020, 1, 2), dt.date(2020, 1, 2)).count() == 0
    assert CAL.date_spine(spark, dt.date(2020, 1, 3), dt.date(2020, 1, 2)).count() == 0


def test_dim_date_keys(spark):
    dim = M.dim_date(CAL.date_spine(spark, dt.date(2025, 2, 21), dt.date(2025, 2, 22)))
    r = dim.first()
    assert (r["year"], r["month"], r["day"]) == (2025, 2, 21)
    assert r["date_key"] == "d11e06910363af0c880f52e0dca92c98"


def test_attributes_leap_day(spark):
    days = CAL.date_spine(spark, dt.date(2024, 2, 29), dt.date(2024, 3, 1))
    r = CAL.date_attributes(days).first()
    assert r["day_of_week"] == 5 and r["iso_day_of_week"] == 4  # a Thursday
    assert r["day_of_year"] == 60 and r["iso_week_of_year"] == 9
    assert r["week_start_date"] == dt.date(2024, 2, 25)
    assert r["month_end_date"] == dt.date(2024, 2, 29)
    assert r["day_name"] == "Thursday" and r["month_name"] == "February"
    assert r["quarter_of_year"] == 1 and r["year_end_date"] == dt.date(2024, 12, 31)


def _fiscal(spark, start, end):
    days = CAL.date_spine(spark, start, end)
    return {r["date_day"]: r for r in CAL.fiscal_periods(days).collect()}


def test_fiscal_53_and_52_week_years(spark):
    f = _fiscal(spark, dt.date(2023, 1, 1), dt.date(2025, 3, 1))
    assert f[dt.date(2023, 1, 28)]["fiscal_year_number"] == 2022
    assert f[dt.date(2023, 1, 29)]["fiscal_year_number"] == 2023
    assert f[dt.date(2023, 1, 29)]["fiscal_week_of_year"] == 1
    end23 = f[dt.date(2024, 2, 3)]
    assert end23["fiscal_year_number"] == 2023 and end23["fiscal_week_of_year"] == 53
    assert end23["fiscal_period_number"] == 12 and end23["fiscal_quarter_number"] == 4
    assert end23["fiscal_week_of_period"] == 5
    assert f[dt.date(2024, 2, 4)]["fiscal_year_number"] == 2024
    end24 = f[dt.date(2025, 2, 1)]
    assert end24["fiscal_year_number"] == 2024 and end24["fiscal_week_of_year"] == 52
    # periods of 4, 5 and 4 weeks
    w5 = f[dt.date(2023, 1, 29) + dt.timedelta(weeks=4)]
    assert (w5["fiscal_period_number"], w5["fiscal_week_of_period"], w5["fiscal_period_of_quarter"]) == (2, 1, 2)
    w14 = f[dt.date(2023, 1, 29) + dt.timedelta(weeks=13)]
    assert (w14["fiscal_quarter_number"], w14["fiscal_period_number"]) == (2, 4)


def test_calendar_fiscal_join_keeps_days(spark):
    days = CAL.date_spine(spark, dt.date(2020, 1, 1), dt.date(2020, 3, 1))
    fiscal = CAL.fiscal_periods(days).where("date_day >= DATE '2020-02-01'")
    j = CAL.calendar_fiscal_join(CAL.date_attributes(days), fiscal)
    assert j.count() == 60
    assert j.where("fiscal_year_number IS NULL").count() == 31
