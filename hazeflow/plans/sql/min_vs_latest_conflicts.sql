-- Air endpoint-days where the smallest pulled value differs from the latest pull's value.
WITH rows AS (
    SELECT endpoint, pull_date, id, pull_timestamp,
           TRY_CAST(json_extract_string(raw_data, '$.results[#-1].value') AS DOUBLE) AS v
    FROM data_source
    WHERE name = 'openaq' AND endpoint IS NOT NULL AND json_valid(raw_data)
      AND json_type(raw_data, '$.results') = 'ARRAY' AND json_array_length(raw_data, '$.results') > 0
),
valued AS (SELECT * FROM rows WHERE v IS NOT NULL),
g AS (
    SELECT endpoint, pull_date, count(*) AS n_pulls, min(v) AS min_value,
           arg_max(v, (pull_timestamp, id)) AS latest_value
    FROM valued GROUP BY endpoint, pull_date
)
SELECT * FROM g WHERE n_pulls >= 2 AND min_value IS DISTINCT FROM latest_value
