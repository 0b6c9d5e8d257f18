-- Calendar days of the widened spine with their fiscal year, period and week.
WITH b AS (
    SELECT least(DATE '1998-12-30', coalesce(min(pull_date), DATE '1998-12-30')) AS s,
           greatest(DATE '2026-01-01', coalesce(max(pull_date) + 1, DATE '2026-01-01')) AS e
    FROM data_source
),
days AS (SELECT CAST(d AS DATE) AS date_day FROM b, range(b.s, b.e, INTERVAL 1 DAY) t(d)),
ends AS (
    SELECT date_day,
           make_date(CAST(year(date_day) AS INTEGER), 1, 27) AS j27
    FROM days
),
fy AS (
    SELECT date_day,
           CASE WHEN date_day <= j27 + CAST(CASE WHEN dayofweek(j27) = 6 THEN 7 ELSE (13 - dayofweek(j27)) % 7 END AS INTEGER)
                THEN year(date_day) - 1 ELSE year(date_day) END AS fy
    FROM ends
),
st AS (
    SELECT date_day, fy,
           make_date(CAST(fy AS INTEGER), 1, 27) AS k27
    FROM fy
),
wk AS (
    SELECT date_day, fy,
           CAST(floor(datediff('day', k27 + CAST(CASE WHEN dayofweek(k27) = 6 THEN 7 ELSE (13 - dayofweek(k27)) % 7 END AS INTEGER) + 1, date_day) / 7) + 1 AS INTEGER) AS week
    FROM st
),
q AS (SELECT date_day, fy, week, least(CAST(ceil(week / 13.0) AS INTEGER), 4) AS quarter FROM wk),
p AS (
    SELECT date_day, fy, week, quarter, week - 13 * (quarter - 1) AS wq,
           CASE WHEN week - 13 * (quarter - 1) <= 4 THEN 1 WHEN week - 13 * (quarter - 1) <= 9 THEN 2 ELSE 3 END AS pq
    FROM q
),
fiscal AS (
    SELECT date_day, CAST(fy AS INTEGER) AS fiscal_year_number, week AS fiscal_week_of_year,
       CAST(wq - CASE pq WHEN 1 THEN 0 WHEN 2 THEN 4 ELSE 9 END AS INTEGER) AS fiscal_week_of_period,
       CAST(3 * (quarter - 1) + pq AS INTEGER) AS fiscal_period_number,
       quarter AS fiscal_quarter_number, CAST(pq AS INTEGER) AS fiscal_period_of_quarter
FROM p
)
SELECT d.date_day, CAST(month(d.date_day) AS INTEGER) AS month_of_year,
       CAST(dayofweek(d.date_day) + 1 AS INTEGER) AS day_of_week,
       f.fiscal_year_number, f.fiscal_period_number, f.fiscal_week_of_year
FROM days d LEFT JOIN fiscal f ON f.date_day = d.date_day
