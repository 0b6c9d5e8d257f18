-- Calendar attributes of every day of the spine widened to cover the pull dates.
WITH b AS (
    SELECT least(DATE '1998-12-30', coalesce(min(pull_date), DATE '1998-12-30')) AS s,
           greatest(DATE '2026-01-01', coalesce(max(pull_date) + 1, DATE '2026-01-01')) AS e
    FROM data_source
),
days AS (SELECT CAST(d AS DATE) AS date_day FROM b, range(b.s, b.e, INTERVAL 1 DAY) t(d))
SELECT date_day,
       CAST(date_day - 1 AS DATE) AS prior_date_day,
       CAST(date_day + 1 AS DATE) AS next_date_day,
       CAST(dayofweek(date_day) + 1 AS INTEGER) AS day_of_week,
       CAST(isodow(date_day) AS INTEGER) AS iso_day_of_week,
       CAST(dayofyear(date_day) AS INTEGER) AS day_of_year,
       CAST(date_day - CAST(dayofweek(date_day) AS INTEGER) AS DATE) AS week_start_date,
       CAST(week(date_day) AS INTEGER) AS iso_week_of_year,
       CAST(month(date_day) AS INTEGER) AS month_of_year,
       CAST(quarter(date_day) AS INTEGER) AS quarter_of_year,
       CAST(date_trunc('month', date_day) AS DATE) AS month_start_date,
       CAST(last_day(date_day) AS DATE) AS month_end_date,
       CAST(date_trunc('year', date_day) AS DATE) AS year_start_date,
       make_date(CAST(year(date_day) AS INTEGER), 12, 31) AS year_end_date,
       dayname(date_day) AS day_name,
       monthname(date_day) AS month_name
FROM days
