-- Pulls per endpoint and day, distinct payload texts (null counted) and time span.
SELECT endpoint, pull_date, count(*) AS n_pulls,
       count(DISTINCT raw_data) + max(CASE WHEN raw_data IS NULL THEN 1 ELSE 0 END) AS n_distinct_payloads,
       min(pull_timestamp) AS first_pull, max(pull_timestamp) AS last_pull
FROM data_source
WHERE endpoint IS NOT NULL
GROUP BY endpoint, pull_date
