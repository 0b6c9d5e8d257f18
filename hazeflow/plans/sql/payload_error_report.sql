-- Raw rows whose payload can never yield fact rows, with the first matching reason.
WITH j AS (
    SELECT id, name, raw_data, lower(trim(name)) AS n,
           CASE WHEN raw_data IS NOT NULL AND json_valid(raw_data) THEN raw_data END AS v
    FROM data_source
    WHERE lower(trim(name)) IN ('world bank', 'openaq')
),
k AS (
    SELECT id, name, raw_data, v,
           CASE WHEN n = 'world bank' THEN json_type(v, '$[1]') ELSE json_type(v, '$.results') END AS t,
           CASE WHEN n = 'world bank' THEN json_array_length(v, '$[1]') ELSE json_array_length(v, '$.results') END AS len
    FROM j
)
SELECT id, name,
       CASE WHEN raw_data IS NULL THEN 'sql_null'
            WHEN json_type(v) = 'NULL' THEN 'json_null'
            WHEN t IS DISTINCT FROM 'ARRAY' THEN 'error_body'
            WHEN len = 0 THEN 'empty' END AS reason
FROM k
WHERE raw_data IS NULL OR json_type(v) = 'NULL' OR t IS DISTINCT FROM 'ARRAY' OR len = 0
