-- Statistic names of the newest air day's summaries (readings with a non-empty summary).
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
)
SELECT md5(name) AS agg_type_key, name FROM names
