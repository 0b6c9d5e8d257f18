-- Year-over-year change of each country's current urban population percentage.
WITH obs AS (
    SELECT pull_date, unnest(json_extract(raw_data, '$[1][*]')) AS e
    FROM data_source
    WHERE name = 'world bank' AND context = 'urban population percentage'
      AND json_valid(raw_data) AND json_type(raw_data, '$[1]') = 'ARRAY'
),
v AS (
    SELECT json_extract_string(e, '$.countryiso3code') AS iso3, json_extract_string(e, '$.date') AS year_text,
           pull_date, CAST(json_extract_string(e, '$.value') AS DOUBLE) AS x
    FROM obs WHERE json_type(e, '$.value') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
),
latest AS (
    SELECT iso3, year_text, arg_max(pull_date, pull_date) AS pull_date FROM v GROUP BY ALL
),
cur AS (
    SELECT l.iso3, CAST(l.year_text AS INTEGER) AS year, min(v.x) AS value
    FROM latest l JOIN v ON v.iso3 IS NOT DISTINCT FROM l.iso3 AND v.year_text = l.year_text AND v.pull_date = l.pull_date
    WHERE regexp_full_match(l.year_text, '[0-9]{4}')
    GROUP BY ALL
)
SELECT c.iso3, c.year, c.value, c.value - p.value AS change
FROM cur c LEFT JOIN cur p ON p.iso3 IS NOT DISTINCT FROM c.iso3 AND p.year = c.year - 1
