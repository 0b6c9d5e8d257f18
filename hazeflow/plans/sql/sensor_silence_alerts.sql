-- Every pair of neighbouring reports of a sensor that lie more than 72 hours apart, and open ends.
WITH reports AS (
    SELECT DISTINCT r.sensor_id, d.pull_timestamp AS t
    FROM data_source d JOIN fetch_requests r ON d.request_seq = r.request_seq
    WHERE d.name = 'openaq' AND r.sensor_id IS NOT NULL AND json_valid(d.raw_data)
      AND json_type(d.raw_data, '$.results') = 'ARRAY' AND json_array_length(d.raw_data, '$.results') > 0
),
pairs AS (SELECT *, lead(t) OVER (PARTITION BY sensor_id ORDER BY t) AS next FROM reports)
SELECT sensor_id, t AS silent_since, t + INTERVAL 72 HOURS AS alert_at, next AS resumed_at
FROM pairs
WHERE coalesce(next, (SELECT max(pull_timestamp) FROM data_source WHERE name = 'openaq')) > t + INTERVAL 72 HOURS
  AND (next IS NOT NULL OR sensor_id NOT IN (SELECT sensor_id FROM sensors WHERE last_seen IS NOT NULL))
