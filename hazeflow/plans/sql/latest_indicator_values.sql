-- Current value per country, listed indicator and year: smallest value of the latest pull date.
WITH obs AS (
    SELECT pull_date, context, unnest(json_extract(raw_data, '$[1][*]')) AS e
    FROM data_source
    WHERE name = 'world bank' AND json_valid(raw_data) AND json_type(raw_data, '$[1]') = 'ARRAY'
      AND context IN ('total population', 'total urban population', 'total rural population',
                      'largest city population', 'urban population percentage', 'rural population percentage',
                      'largest city population percentage', 'air pollution mean annual exposure')
),
v AS (
    SELECT json_extract_string(e, '$.countryiso3code') AS iso3, context,
           json_extract_string(e, '$.date') AS year_text, pull_date,
           CAST(json_extract_string(e, '$.value') AS DOUBLE) AS x
    FROM obs
    WHERE json_type(e, '$.value') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
),
latest AS (
    SELECT iso3, context, year_text, max(pull_date) AS pull_date FROM v GROUP BY ALL
)
SELECT l.iso3, l.context, l.year_text, l.pull_date, min(v.x) AS value
FROM latest l JOIN v ON v.iso3 IS NOT DISTINCT FROM l.iso3 AND v.context = l.context
    AND v.year_text IS NOT DISTINCT FROM l.year_text AND v.pull_date = l.pull_date
GROUP BY ALL
