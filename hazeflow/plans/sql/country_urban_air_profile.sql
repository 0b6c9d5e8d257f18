-- Newest and oldest values by year beside the mean of all daily pm25 values of a country's sensors.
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
),
known AS (
SELECT l.iso3, l.context, l.year_text, l.pull_date, min(v.x) AS value
FROM latest l JOIN v ON v.iso3 IS NOT DISTINCT FROM l.iso3 AND v.context = l.context
    AND v.year_text IS NOT DISTINCT FROM l.year_text AND v.pull_date = l.pull_date
GROUP BY ALL
),
y AS (SELECT iso3, context, CAST(year_text AS INTEGER) AS year, value FROM known WHERE regexp_full_match(year_text, '[0-9]{4}')),
k AS (
    SELECT iso3, context, min(year) AS a, max(year) AS b, arg_min(value, year) AS va, arg_max(value, year) AS vb
    FROM y GROUP BY iso3, context
),
daily AS (
    SELECT r.sensor_id, d.pull_date, min(CAST(json_extract_string(e.e, '$.value') AS DOUBLE)) AS v
    FROM data_source d JOIN fetch_requests r ON d.request_seq = r.request_seq,
         LATERAL (SELECT unnest(json_extract(d.raw_data, '$.results[*]')) AS e) e
    WHERE d.name = 'openaq' AND json_valid(d.raw_data) GROUP BY ALL
),
air AS (
    SELECT s.country_id, avg(v) AS mean, count(v) AS n
    FROM daily JOIN sensors s USING (sensor_id) WHERE s.parameter = 'pm25' GROUP BY s.country_id
)
SELECT c.country_id, c.country, u.b AS urban_year, u.vb AS urban_percent,
       CASE WHEN t.b > t.a AND t.va > 0 AND t.vb > 0 THEN 100 * (pow(t.vb / t.va, 1.0 / (t.b - t.a)) - 1) END AS urban_growth_percent,
       x.b AS exposure_year, x.vb AS exposure_pm25, air.mean AS measured_pm25, coalesce(air.n, 0) AS n_sensor_days
FROM countries c
LEFT JOIN k u ON u.iso3 = c.iso3 AND u.context = 'urban population percentage'
LEFT JOIN k t ON t.iso3 = c.iso3 AND t.context = 'total urban population'
LEFT JOIN k x ON x.iso3 = c.iso3 AND x.context = 'air pollution mean annual exposure'
LEFT JOIN air ON air.country_id = c.country_id
