-- Rows, null payloads and payload bytes per source spelling and pull date.
SELECT name, pull_date, count(*) AS n_rows, count(*) FILTER (WHERE raw_data IS NULL) AS n_null,
       CAST(coalesce(sum(octet_length(encode(raw_data))), 0) AS BIGINT) AS payload_bytes
FROM data_source
GROUP BY name, pull_date
