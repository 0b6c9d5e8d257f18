-- The newest air day's staging, as the published view returns it.
SELECT id AS raw_id, name AS raw_source_name, type AS raw_type, context, raw_data, pull_date, pull_timestamp
FROM data_source
WHERE name = 'openaq' AND pull_date = (SELECT max(pull_date) FROM data_source WHERE name = 'openaq')
