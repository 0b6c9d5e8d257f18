-- The air fact for every air pull date, each date computed from its own pulls.
WITH staged AS (
    SELECT id, raw_data, pull_date FROM data_source WHERE name = 'openaq' AND json_valid(raw_data)
),
readings AS (
    SELECT id, raw_data, pull_date, generate_subscripts(json_extract(raw_data, '$.results[*]'), 1) AS pos,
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
groups AS (SELECT pull_date, summary, min(value) AS air_value FROM canon GROUP BY pull_date, summary),
stats AS (SELECT pull_date, air_value, unnest(summary) AS s FROM groups)
SELECT
    md5(strftime(pull_date, '%Y-%m-%d') || '-' || s.k || '-openaq') AS air_key,
    md5(concat_ws('-', year(pull_date), month(pull_date), day(pull_date))) AS date_key,
    md5('openaq') AS source_key,
    md5('indonesia-jakarta') AS location_key,
    md5('pm25-µg/m³') AS parameter_key,
    md5(s.k) AS agg_type_key,
    s.v AS agg_value,
    air_value
FROM stats
