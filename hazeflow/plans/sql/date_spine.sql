-- Days from the default bounds widened to cover every pull date; end excluded.
WITH b AS (
    SELECT least(DATE '1998-12-30', coalesce(min(pull_date), DATE '1998-12-30')) AS s,
           greatest(DATE '2026-01-01', coalesce(max(pull_date) + 1, DATE '2026-01-01')) AS e
    FROM data_source
)
SELECT CAST(d AS DATE) AS date_day
FROM b, range(b.s, b.e, INTERVAL 1 DAY) t(d)
