-- Groups of rows repeating one payload for one endpoint and day.
SELECT min(id) AS first_id, count(*) AS n_rows
FROM data_source
GROUP BY name, context, endpoint, pull_date, raw_data
HAVING count(*) >= 2
