-- Rows stored after a row with a smaller id pulled more than an hour later.
WITH w AS (
    SELECT id, pull_timestamp,
           max(pull_timestamp) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
    FROM data_source
)
SELECT id, pull_timestamp, CAST(date_diff('second', pull_timestamp, prior) AS BIGINT) AS lag_seconds
FROM w
WHERE prior > pull_timestamp + INTERVAL 1 HOUR
