-- Every day of each sensor's span is listed, covered ones are taken out, and the rest is put in runs.
WITH covered AS (
    SELECT DISTINCT r.sensor_id, d.pull_date AS day
    FROM data_source d JOIN fetch_requests r ON d.request_seq = r.request_seq
    WHERE d.name = 'openaq' AND r.sensor_id IS NOT NULL AND json_valid(d.raw_data)
      AND json_type(d.raw_data, '$.results') = 'ARRAY' AND json_array_length(d.raw_data, '$.results') > 0
),
spans AS (
    SELECT c.sensor_id, min(c.day) AS low,
           least((SELECT max(pull_date) FROM data_source WHERE name = 'openaq'), CAST(any_value(s.last_seen) AS DATE)) AS high
    FROM covered c LEFT JOIN sensors s USING (sensor_id) GROUP BY c.sensor_id
),
days AS (SELECT sensor_id, CAST(unnest(range(low, high + 1, INTERVAL 1 DAY)) AS DATE) AS day FROM spans),
missed AS (SELECT * FROM days ANTI JOIN covered USING (sensor_id, day)),
runs AS (
    SELECT sensor_id, day, day - CAST(row_number() OVER (PARTITION BY sensor_id ORDER BY day) AS INTEGER) AS run FROM missed
)
SELECT sensor_id, 'openaq' AS source, 'API' AS type, 'air pollution measurement' AS context,
       'https://air.example.invalid/v3/sensors/' || sensor_id || '/measurements/daily' AS endpoint,
       strftime(min(day) - 1, '%Y-%m-%d') AS datetime_from, strftime(max(day), '%Y-%m-%d') AS datetime_to, count(*) AS n_days
FROM runs GROUP BY sensor_id, run
