-- Source names staged on the newest air pull date.
SELECT DISTINCT md5(name) AS source_key, name
FROM data_source
WHERE name IN ('world bank', 'openaq')
  AND pull_date = (SELECT max(pull_date) FROM data_source WHERE name = 'openaq')
