-- Long daily air statistics for the newest air pull date: one row per distinct
-- summary (compared as name -> double maps) and statistic.
WITH day AS (
    SELECT max(pull_date) AS d FROM data_source WHERE name = 'openaq'
),
staged AS (
    SELECT s.id, s.raw_data, s.pull_date
    FROM data_source s, day
    WHERE s.name = 'openaq' AND s.pull_date = day.d AND json_valid(s.raw_data)
),
readings AS (
    SELECT id, pull_date, generate_subscripts(json_extract(raw_data, '$.results[*]'), 1) AS pos,
           unnest(json_extract(raw_data, '$.results[*]')) AS r
    FROM staged
    WHERE json_type(raw_data, '$.results') = 'ARRAY'
),
members AS (
    SELECT id, pos, pull_date, TRY_CAST(json_extract_string(r, '$.value') AS DOUBLE) AS value,
           unnest(json_keys(r, '$.summary')) AS k, r
    FROM readings
    WHERE json_type(r, '$.summary') = 'OBJECT'
),
typed AS (
    SELECT id, pos, pull_date, value, k,
           TRY_CAST(json_extract_string(r, '$.summary."' || k || '"') AS DOUBLE) AS v
    FROM members
),
canon AS (
    SELECT id, pos, pull_date, any_value(value) AS value,
           list_sort(list(struct_pack(k := k, v := v))) AS summary
    FROM typed
    GROUP BY id, pos, pull_date
),
groups AS (
    SELECT pull_date, summary, min(value) AS air_value FROM canon GROUP BY pull_date, summary
)
SELECT pull_date, air_value, s.k AS key, s.v AS value
FROM (SELECT pull_date, air_value, unnest(summary) AS s FROM groups)
