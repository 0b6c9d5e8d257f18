-- The newest day's indicator fact joined to a calendar from 1960 to 2025 on the day key.
WITH day AS (SELECT max(pull_date) AS d FROM data_source WHERE name = 'world bank'),
obs AS (
    SELECT s.context, unnest(json_extract(s.raw_data, '$[1][*]')) AS e
    FROM data_source s, day
    WHERE s.name = 'world bank' AND s.pull_date = day.d AND json_valid(s.raw_data)
      AND json_type(s.raw_data, '$[1]') = 'ARRAY'
),
wide AS (
    SELECT json_extract_string(e, '$.date') AS year_text,
           CAST(round(min(CASE WHEN context = 'total population'
                               THEN TRY_CAST(json_extract_string(e, '$.value') AS DECIMAL(38, 9)) END)) AS BIGINT) AS total_population,
           CAST(round(min(CASE WHEN context = 'total urban population'
                               THEN TRY_CAST(json_extract_string(e, '$.value') AS DECIMAL(38, 9)) END)) AS BIGINT) AS urban_population,
           min(CASE WHEN context = 'urban population percentage'
                    THEN TRY_CAST(json_extract_string(e, '$.value') AS DOUBLE) END) AS urban_population_percent
    FROM obs GROUP BY 1
),
cal AS (
    SELECT CAST(year(d) AS INTEGER) AS year, md5(concat_ws('-', year(d), month(d), day(d))) AS date_key
    FROM range(DATE '1960-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d)
)
SELECT cal.year, w.total_population, w.urban_population, w.urban_population_percent
FROM wide w
JOIN cal ON cal.date_key = md5(concat_ws('-', coalesce(w.year_text, '_dbt_utils_surrogate_key_null_'), '1', '1'))
