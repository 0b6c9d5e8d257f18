-- Days inside each sensor's stored span with no stored pull.
WITH seen AS (
    SELECT DISTINCT r.sensor_id, d.pull_date
    FROM data_source d JOIN fetch_requests r ON d.request_seq = r.request_seq
    WHERE r.sensor_id IS NOT NULL
),
spans AS (SELECT sensor_id, min(pull_date) AS lo, max(pull_date) AS hi FROM seen GROUP BY sensor_id),
days AS (
    SELECT sensor_id, CAST(unnest(range(lo, hi + 1, INTERVAL 1 DAY)) AS DATE) AS day FROM spans
)
SELECT sensor_id, day FROM days
WHERE NOT EXISTS (SELECT 1 FROM seen WHERE seen.sensor_id = days.sensor_id AND seen.pull_date = days.day)
