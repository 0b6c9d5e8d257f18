-- The statistic-name dimension after each air day's upsert: every name first seen on or before that day.
WITH air AS (SELECT pull_date, raw_data FROM data_source WHERE name = 'openaq'),
readings AS (
    SELECT pull_date, unnest(json_extract(raw_data, '$.results[*]')) AS r
    FROM air WHERE json_valid(raw_data) AND json_type(raw_data, '$.results') = 'ARRAY'
),
members AS (
    SELECT pull_date, unnest(json_keys(r, '$.summary')) AS k
    FROM readings WHERE json_type(r, '$.summary') = 'OBJECT'
),
first_seen AS (SELECT k, min(pull_date) AS first_day FROM members GROUP BY k),
days AS (SELECT DISTINCT pull_date FROM air)
SELECT d.pull_date, md5(f.k) AS agg_type_key, f.k AS name
FROM days d JOIN first_seen f ON f.first_day <= d.pull_date
