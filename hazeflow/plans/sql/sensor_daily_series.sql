-- Each sensor's smallest reading per pull date and its stored rows that day.
WITH rows AS (
    SELECT d.id, d.pull_date, r.sensor_id, d.raw_data
    FROM data_source d JOIN fetch_requests r ON d.request_seq = r.request_seq
    WHERE d.name = 'openaq' AND r.sensor_id IS NOT NULL
),
per_row AS (
    SELECT sensor_id, pull_date,
           CASE WHEN json_valid(raw_data) AND json_type(raw_data, '$.results') = 'ARRAY'
                THEN json_array_length(raw_data, '$.results') ELSE 0 END AS n,
           CASE WHEN json_valid(raw_data) AND json_type(raw_data, '$.results') = 'ARRAY'
                THEN list_min(list_transform(json_extract(raw_data, '$.results[*].value'),
                                             lambda x: TRY_CAST(json_extract_string(x, '$') AS DOUBLE))) END AS m
    FROM rows
)
SELECT sensor_id, pull_date, min(m) AS daily_value, count(*) AS n_pulls
FROM per_row
GROUP BY sensor_id, pull_date
HAVING sum(n) > 0
