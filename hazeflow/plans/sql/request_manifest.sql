-- One request per country (1 to 64) and listed series, plus one per active sensor.
SELECT 'world bank' AS source, 'API' AS type, s.context,
       'https://indicators.example.invalid/v2/country/' || c.iso3 || '/indicator/' || s.series_code AS endpoint,
       'json' AS format, '1999:2023' AS date
FROM countries c, indicator_series s
WHERE c.country_id BETWEEN 1 AND 64 AND s.measure_column IS NOT NULL
UNION ALL
SELECT 'openaq', 'API', 'air pollution measurement',
       'https://air.example.invalid/v3/sensors/' || sensor_id || '/measurements/daily', NULL, NULL
FROM sensors
WHERE last_seen IS NULL
