"""Calendar generators: a date spine, calendar attributes and a 4-5-4 fiscal calendar.

The spine is generated from two bounds with ``sequence``/``explode``; its size
depends only on the date range (about 366 rows a year), never on the data.
Every attribute, fiscal ones included, is plain per-row date arithmetic, so no
join or window is needed to label a day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Default bounds of the day dimension; the end is excluded.
DEFAULT_START = dt.date(1998, 12, 30)
DEFAULT_END = dt.date(2026, 1, 1)


def spine_between(bounds: DataFrame, start: str = "start", end: str = "end") -> DataFrame:
    """One ``date_day`` row per day with ``start <= d < end`` for each bounds row.

    An end not after its start gives no rows.
    """
    s, e = F.col(start), F.col(end)
    days = F.when(e > s, F.sequence(s, F.date_sub(e, 1)))
    return bounds.select(F.explode(days).alias("date_day"))


def date_spine(spark: SparkSession, start=DEFAULT_START, end=DEFAULT_END,
               cover: DataFrame | None = None, date_col: str = "pull_date") -> DataFrame:
    """Days from ``start`` up to but excluding ``end``.

    With ``cover``, the bounds widen so that every non-null ``date_col`` value
    of ``cover`` has a day: start moves to the least date if earlier, end to
    the day after the greatest date if later.  The bounds come from one
    aggregate over a single pruned column, computed lazily with the spine.
    """
    s, e = F.lit(start).cast("date"), F.lit(end).cast("date")
    if cover is None:
        bounds = spark.range(1).select(s.alias("start"), e.alias("end"))
    else:
        agg = cover.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi"))
        bounds = agg.select(
            F.least(s, F.coalesce(F.col("lo"), s)).alias("start"),
            F.greatest(e, F.coalesce(F.date_add(F.col("hi"), 1), e)).alias("end"))
    return spine_between(bounds)


def date_attributes(days: DataFrame, date_col: str = "date_day") -> DataFrame:
    """Calendar attributes of each day (Sunday-based and ISO weeks, names, bounds)."""
    d = F.col(date_col)
    return days.select(
        d.alias("date_day"),
        F.date_sub(d, 1).alias("prior_date_day"),
        F.date_add(d, 1).alias("next_date_day"),
        F.dayofweek(d).alias("day_of_week"),
        (F.weekday(d) + 1).alias("iso_day_of_week"),
        F.dayofyear(d).alias("day_of_year"),
        F.date_sub(d, F.dayofweek(d) - 1).alias("week_start_date"),
        F.weekofyear(d).alias("iso_week_of_year"),
        F.month(d).alias("month_of_year"),
        F.quarter(d).alias("quarter_of_year"),
        F.trunc(d, "month").alias("month_start_date"),
        F.last_day(d).alias("month_end_date"),
        F.trunc(d, "year").alias("year_start_date"),
        F.make_date(F.year(d), F.lit(12), F.lit(31)).alias("year_end_date"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.date_format(d, "MMMM").alias("month_name"),
    )


def fiscal_year_end(year: Column, year_end_month: int = 1) -> Column:
    """Last day of the fiscal year closing in ``year``: the first Saturday
    strictly after the 27th of ``year_end_month`` (so the Saturday nearest the
    end of that month, between the 28th and the 3rd of the next month)."""
    return F.next_day(F.make_date(year, F.lit(year_end_month), F.lit(27)), "Sat")


def fiscal_periods(days: DataFrame, date_col: str = "date_day", year_end_month: int = 1) -> DataFrame:
    """A 4-5-4 retail calendar: fiscal year, week, period and quarter of each day.

    Weeks start on Sunday.  Fiscal year ``Y`` ends in the calendar year after
    ``Y`` and starts the day after fiscal year ``Y - 1`` ends.  Quarters hold
    periods of 4, 5 and 4 weeks; a 53rd week joins period 12.
    """
    d = F.col(date_col)
    y = F.year(d)
    fy = F.when(d <= fiscal_year_end(y, year_end_month), y - 1).otherwise(y)
    start = F.date_add(fiscal_year_end(fy, year_end_month), 1)
    week = (F.floor(F.datediff(d, start) / 7) + 1).cast("int")
    quarter = F.least(F.ceil(week / 13), F.lit(4)).cast("int")
    wq = week - 13 * (quarter - 1)
    pq = F.when(wq <= 4, 1).when(wq <= 9, 2).otherwise(3)
    week_of_period = wq - F.when(pq == 1, 0).when(pq == 2, 4).otherwise(9)
    return days.select(
        d.alias("date_day"),
        fy.cast("int").alias("fiscal_year_number"),
        week.alias("fiscal_week_of_year"),
        week_of_period.cast("int").alias("fiscal_week_of_period"),
        (3 * (quarter - 1) + pq).cast("int").alias("fiscal_period_number"),
        quarter.alias("fiscal_quarter_number"),
        pq.cast("int").alias("fiscal_period_of_quarter"),
    )


def calendar_fiscal_join(calendar: DataFrame, fiscal: DataFrame) -> DataFrame:
    """Calendar days with their fiscal attributes; days without a fiscal row keep nulls.

    Both sides are bounded by the date range (one row per day), so the join
    stays small whatever the size of the data that widened the range.
    """
    j = calendar.join(fiscal, "date_day", "left")
    return j.select("date_day", "month_of_year", "day_of_week", "fiscal_year_number",
                    "fiscal_period_number", "fiscal_week_of_year")
