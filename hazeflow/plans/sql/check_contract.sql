-- Contract problems that depend on the data: text longer than its declared length, in characters.
-- Keys are 32-character hashes and the location and pollutant are literals, so only the statistic
-- names of the newest air day and the staged source names can exceed their bounds; column names and
-- types are fixed by the jobs and match their declarations.
WITH day AS (SELECT max(pull_date) AS d FROM data_source WHERE name = 'openaq'),
readings AS (
    SELECT unnest(json_extract(s.raw_data, '$.results[*]')) AS r
    FROM data_source s, day
    WHERE s.name = 'openaq' AND s.pull_date = day.d AND json_valid(s.raw_data)
      AND json_type(s.raw_data, '$.results') = 'ARRAY'
),
names AS (
    SELECT DISTINCT unnest(json_keys(r, '$.summary')) AS name
    FROM readings WHERE json_type(r, '$.summary') = 'OBJECT'
),
bounds AS (
    SELECT model, column_name, max_length FROM mart_contracts WHERE max_length IS NOT NULL
),
agg_type AS (
    SELECT 'dim_agg_type' AS model, 'name' AS column_name, count(*) AS n_rows
    FROM names, bounds b
    WHERE b.model = 'dim_agg_type' AND b.column_name = 'name' AND length(names.name) > b.max_length
),
sources AS (
    SELECT 'dim_source' AS model, 'name' AS column_name, count(*) AS n_rows
    FROM (SELECT DISTINCT name FROM data_source
          WHERE name IN ('world bank', 'openaq') AND pull_date = (SELECT d FROM day)) s, bounds b
    WHERE b.model = 'dim_source' AND b.column_name = 'name' AND length(s.name) > b.max_length
)
SELECT model, column_name, 'too_long' AS problem, n_rows FROM agg_type WHERE n_rows > 0
UNION ALL
SELECT model, column_name, 'too_long' AS problem, n_rows FROM sources WHERE n_rows > 0
