-- Air keys of the newest day's air fact that occur more than once.
WITH day AS (SELECT max(pull_date) AS d FROM data_source WHERE name = 'openaq'),
staged AS (
    SELECT s.id, s.raw_data, s.pull_date FROM data_source s, day
    WHERE s.name = 'openaq' AND s.pull_date = day.d AND json_valid(s.raw_data)
),
readings AS (
    SELECT id, raw_data, pull_date, generate_subscripts(json_extract(raw_data, '$.results[*]'), 1) AS pos,
           unnest(json_extract(raw_data, '$.results[*]')) AS r
    FROM staged WHERE json_type(raw_data, '$.results') = 'ARRAY'
),
members AS (
    SELECT id, raw_data, pos, pull_date, unnest(json_keys(r, '$.summary')) AS k, r
    FROM readings WHERE json_type(r, '$.summary') = 'OBJECT'
),
canon AS (
    SELECT pull_date,
           list_sort(list(struct_pack(k := k, v := TRY_CAST(json_extract_string(r, '$.summary."' || k || '"') AS DOUBLE)))) AS summary
    FROM members GROUP BY id, pos, pull_date
),
groups AS (SELECT DISTINCT pull_date, summary FROM canon),
keys AS (
    SELECT md5(strftime(pull_date, '%Y-%m-%d') || '-' || s.k || '-openaq') AS air_key
    FROM (SELECT pull_date, unnest(summary) AS s FROM groups)
)
SELECT air_key, count(*) AS occurrences FROM keys GROUP BY air_key HAVING count(*) > 1
