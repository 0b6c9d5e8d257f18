-- Distinct staged source names of both sources on the newest air pull date.
SELECT DISTINCT name AS raw_source_name
FROM data_source
WHERE name IN ('world bank', 'openaq')
  AND pull_date = (SELECT max(pull_date) FROM data_source WHERE name = 'openaq')
