-- Active sensors whose newest stored air pull is more than three days older than the newest air pull date.
WITH air AS (SELECT request_seq, pull_date FROM data_source WHERE name = 'openaq'),
newest AS (SELECT max(pull_date) AS d FROM air),
last AS (
    SELECT r.sensor_id, max(a.pull_date) AS last_pull_date
    FROM air a JOIN fetch_requests r ON a.request_seq = r.request_seq
    WHERE r.sensor_id IS NOT NULL
    GROUP BY r.sensor_id
)
SELECT s.sensor_id, s.country_id, s.parameter, l.last_pull_date,
       CAST(date_diff('day', l.last_pull_date, (SELECT d FROM newest)) AS INTEGER) AS days_since_pull
FROM sensors s LEFT JOIN last l ON s.sensor_id = l.sensor_id
WHERE s.last_seen IS NULL
  AND (l.last_pull_date IS NULL OR date_diff('day', l.last_pull_date, (SELECT d FROM newest)) > 3)
