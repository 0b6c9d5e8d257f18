-- Monthly mean of daily pm25 sensor values per country.
WITH rows AS (
    SELECT d.pull_date, r.sensor_id, d.raw_data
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
),
daily AS (
    SELECT sensor_id, pull_date, min(m) AS v FROM per_row GROUP BY ALL HAVING sum(n) > 0
)
SELECT s.country_id, CAST(date_trunc('month', d.pull_date) AS DATE) AS month,
       count(d.v) AS n_sensor_days, avg(d.v) AS mean_value
FROM daily d JOIN sensors s ON d.sensor_id = s.sensor_id
WHERE s.parameter = 'pm25'
GROUP BY ALL
