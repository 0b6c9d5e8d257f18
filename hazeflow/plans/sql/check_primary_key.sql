-- Row count, non-null and distinct air keys of the newest day's air fact.
WITH day AS (SELECT max(pull_date) AS d FROM data_source WHERE name = 'openaq'),
staged AS (
    SELECT s.id, s.raw_data, s.pull_date FROM data_source s, day
    WHERE s.name = 'openaq' AND s.pull_date = day.d AND json_valid(s.raw_data)
),
readings AS (
    SELECT id, pull_date, generate_subscripts(json_extract(raw_data, '$.results[*]'), 1) AS pos, raw_data,
           unnest(json_extract(raw_data, '$.results[*]')) AS r
    FROM staged WHERE json_type(raw_data, '$.results') = 'ARRAY'
),
members AS (
    SELECT id, raw_data, pos, pull_date, TRY_CAST(json_extract_string(r, '$.value') AS DOUBLE) AS value,
           unnest(json_keys(r, '$.summary')) AS k, r
    FROM readings WHERE json_type(r, '$.summary') = 'OBJECT'
),
canon AS (
    SELECT pull_date, any_value(value) AS value,
           list_sort(list(struct_pack(k := k, v := TRY_CAST(json_extract_string(r, '$.summary."' || k || '"') AS DOUBLE)))) AS summary
    FROM members GROUP BY id, pos, pull_date
),
groups AS (SELECT pull_date, summary FROM canon GROUP BY pull_date, summary),
keys AS (
    SELECT md5(strftime(pull_date, '%Y-%m-%d') || '-' || s.k || '-openaq') AS air_key
    FROM (SELECT pull_date, unnest(summary) AS s FROM groups)
)
SELECT count(*) AS n_rows, count(air_key) AS n_non_null, count(DISTINCT air_key) AS n_distinct,
       count(*) = count(air_key) AND count(air_key) = count(DISTINCT air_key) AS passed
FROM keys
