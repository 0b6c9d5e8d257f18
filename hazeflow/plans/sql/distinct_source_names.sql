-- The distinct name of the newest day's air rows.
SELECT DISTINCT name AS raw_source_name
FROM data_source
WHERE name = 'openaq' AND pull_date = (SELECT max(pull_date) FROM data_source WHERE name = 'openaq')
