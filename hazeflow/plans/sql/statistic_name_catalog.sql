-- Every statistic name in air summaries with counts and first and last pull dates.
WITH readings AS (
    SELECT pull_date, unnest(json_extract(raw_data, '$.results[*]')) AS r
    FROM data_source
    WHERE name = 'openaq' AND json_valid(raw_data) AND json_type(raw_data, '$.results') = 'ARRAY'
),
members AS (
    SELECT pull_date, r, unnest(json_keys(r, '$.summary')) AS k
    FROM readings WHERE json_type(r, '$.summary') = 'OBJECT'
)
SELECT k AS name, count(*) AS n_readings,
       count(*) FILTER (WHERE json_type(r, '$.summary."' || k || '"') = 'NULL') AS n_null,
       min(pull_date) AS first_pull_date, max(pull_date) AS last_pull_date
FROM members
GROUP BY k
