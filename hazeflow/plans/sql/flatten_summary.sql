-- One row per member of every air reading's summary object.
WITH readings AS (
    SELECT id, generate_subscripts(json_extract(raw_data, '$.results[*]'), 1) - 1 AS pos,
           unnest(json_extract(raw_data, '$.results[*]')) AS r
    FROM data_source
    WHERE name = 'openaq' AND json_valid(raw_data) AND json_type(raw_data, '$.results') = 'ARRAY'
),
members AS (
    SELECT id, pos, r, unnest(json_keys(r, '$.summary')) AS stat
    FROM readings WHERE json_type(r, '$.summary') = 'OBJECT'
)
SELECT id, CAST(pos AS INTEGER) AS pos, stat,
       TRY_CAST(json_extract_string(r, '$.summary."' || stat || '"') AS DOUBLE) AS stat_value
FROM members
