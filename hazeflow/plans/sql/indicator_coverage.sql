-- Country, listed indicator and year cells from 1999 to 2023 with no current value.
WITH obs AS (
    SELECT context, unnest(json_extract(raw_data, '$[1][*]')) AS e
    FROM data_source
    WHERE name = 'world bank' AND json_valid(raw_data) AND json_type(raw_data, '$[1]') = 'ARRAY'
),
have AS (
    SELECT DISTINCT json_extract_string(e, '$.countryiso3code') AS iso3, context, json_extract_string(e, '$.date') AS y
    FROM obs
    WHERE json_type(e, '$.value') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
      AND context IN (SELECT context FROM indicator_series WHERE measure_column IS NOT NULL)
),
grid AS (
    SELECT c.iso3, s.context, CAST(y AS INTEGER) AS year
    FROM countries c, (SELECT context FROM indicator_series WHERE measure_column IS NOT NULL) s, range(1999, 2024) t(y)
)
SELECT g.iso3, g.context, g.year FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM have h WHERE h.iso3 = g.iso3 AND h.context = g.context AND h.y = CAST(g.year AS VARCHAR))
