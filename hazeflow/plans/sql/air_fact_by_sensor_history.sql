-- The per-sensor air fact of every air pull date.
WITH staged AS (
    SELECT s.id, s.request_seq, s.raw_data, s.pull_date FROM data_source s
    WHERE s.name = 'openaq' AND json_valid(s.raw_data)
),
readings AS (
    SELECT id, request_seq, raw_data, pull_date, generate_subscripts(json_extract(raw_data, '$.results[*]'), 1) AS pos,
           unnest(json_extract(raw_data, '$.results[*]')) AS r
    FROM staged WHERE json_type(raw_data, '$.results') = 'ARRAY'
),
members AS (
    SELECT id, request_seq, pull_date, raw_data, pos, TRY_CAST(json_extract_string(r, '$.value') AS DOUBLE) AS value,
           unnest(json_keys(r, '$.summary')) AS k, r
    FROM readings WHERE json_type(r, '$.summary') = 'OBJECT'
),
canon AS (
    SELECT request_seq, pull_date, any_value(value) AS value,
           list_sort(list(struct_pack(k := k, v := TRY_CAST(json_extract_string(r, '$.summary."' || k || '"') AS DOUBLE)))) AS summary
    FROM members GROUP BY id, request_seq, pull_date, pos
),
tagged AS (
    SELECT c.pull_date, f.sensor_id, c.summary, c.value
    FROM canon c LEFT JOIN fetch_requests f ON c.request_seq = f.request_seq
),
groups AS (SELECT pull_date, sensor_id, summary, min(value) AS air_value FROM tagged GROUP BY pull_date, sensor_id, summary),
stats AS (SELECT pull_date, sensor_id, air_value, unnest(summary) AS s FROM groups)
SELECT st.pull_date, st.sensor_id,
       md5(strftime(st.pull_date, '%Y-%m-%d') || '-' || st.s.k || '-openaq-'
           || coalesce(CAST(st.sensor_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS air_key,
       CASE WHEN c.country_id IS NOT NULL THEN md5(concat_ws('-', coalesce(c.country, '_dbt_utils_surrogate_key_null_'),
                                                       coalesce(c.capital_city, '_dbt_utils_surrogate_key_null_'))) END AS location_key,
       CASE WHEN se.sensor_id IS NOT NULL THEN md5(concat_ws('-', coalesce(se.parameter, '_dbt_utils_surrogate_key_null_'),
                                                        coalesce(se.units, '_dbt_utils_surrogate_key_null_'))) END AS parameter_key,
       md5(st.s.k) AS agg_type_key, st.s.v AS agg_value, st.air_value
FROM stats st
LEFT JOIN sensors se ON st.sensor_id = se.sensor_id
LEFT JOIN countries c ON se.country_id = c.country_id
