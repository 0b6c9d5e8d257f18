-- Each run of equal values on neighbouring pull dates of a country, listed indicator and year.
WITH obs AS (
    SELECT pull_date, context, unnest(json_extract(raw_data, '$[1][*]')) AS e
    FROM data_source
    WHERE name = 'world bank' AND json_valid(raw_data) AND json_type(raw_data, '$[1]') = 'ARRAY'
      AND context IN ('total population', 'total urban population', 'total rural population',
                      'largest city population', 'urban population percentage', 'rural population percentage',
                      'largest city population percentage', 'air pollution mean annual exposure')
),
days AS (
    SELECT json_extract_string(e, '$.countryiso3code') AS iso3, context, json_extract_string(e, '$.date') AS year_text,
           pull_date, min(CAST(json_extract_string(e, '$.value') AS DOUBLE)) AS value
    FROM obs
    WHERE json_type(e, '$.value') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
    GROUP BY ALL
),
starts AS (
    SELECT a.* FROM days a
    WHERE a.value IS DISTINCT FROM (
        SELECT arg_max(b.value, b.pull_date) FROM days b
        WHERE b.iso3 IS NOT DISTINCT FROM a.iso3 AND b.context = a.context
          AND b.year_text IS NOT DISTINCT FROM a.year_text AND b.pull_date < a.pull_date)
),
versions AS (
    SELECT iso3, context, year_text, pull_date AS valid_from, value,
           lead(pull_date) OVER w AS valid_to, value - lag(value) OVER w AS change
    FROM starts WINDOW w AS (PARTITION BY iso3, context, year_text ORDER BY pull_date)
)
SELECT v.iso3, v.context, v.year_text, v.valid_from, v.valid_to, v.value, count(*) AS n_pull_dates, v.change
FROM versions v JOIN days d ON d.iso3 IS NOT DISTINCT FROM v.iso3 AND d.context = v.context
    AND d.year_text IS NOT DISTINCT FROM v.year_text
    AND d.pull_date >= v.valid_from AND (v.valid_to IS NULL OR d.pull_date < v.valid_to)
GROUP BY ALL
