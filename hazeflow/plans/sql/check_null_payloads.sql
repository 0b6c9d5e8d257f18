-- SQL-null payloads in the whole raw table, expected zero.
SELECT 'raw_data' AS column_name, count(*) FILTER (WHERE raw_data IS NULL) AS null_count,
       CAST(0 AS BIGINT) AS expected, count(*) FILTER (WHERE raw_data IS NULL) = 0 AS passed
FROM data_source
