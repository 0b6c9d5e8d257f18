-- Least-squares fit of current pm25 exposure on current urban share over (country, year) pairs.
WITH obs AS (
    SELECT pull_date, context, unnest(json_extract(raw_data, '$[1][*]')) AS e
    FROM data_source
    WHERE name = 'world bank' AND json_valid(raw_data) AND json_type(raw_data, '$[1]') = 'ARRAY'
      AND context IN ('urban population percentage', 'air pollution mean annual exposure')
),
v AS (
    SELECT json_extract_string(e, '$.countryiso3code') AS iso3, context, json_extract_string(e, '$.date') AS year_text,
           pull_date, CAST(json_extract_string(e, '$.value') AS DOUBLE) AS x
    FROM obs WHERE json_type(e, '$.value') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
),
latest AS (SELECT iso3, context, year_text, max(pull_date) AS pull_date FROM v GROUP BY ALL),
cur AS (
    SELECT l.iso3, l.context, l.year_text, min(v.x) AS value
    FROM latest l JOIN v ON v.iso3 IS NOT DISTINCT FROM l.iso3 AND v.context = l.context
        AND v.year_text IS NOT DISTINCT FROM l.year_text AND v.pull_date = l.pull_date
    GROUP BY ALL
),
p AS (
    SELECT x.value AS x, y.value AS y
    FROM cur x JOIN cur y ON x.iso3 = y.iso3 AND x.year_text = y.year_text
    WHERE x.context = 'urban population percentage' AND y.context = 'air pollution mean annual exposure'
)
SELECT count(*) AS n_pairs,
       CASE WHEN count(DISTINCT x) >= 2 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN count(DISTINCT x) >= 2 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(DISTINCT x) >= 2 THEN regr_r2(y, x) END AS r2
FROM p
