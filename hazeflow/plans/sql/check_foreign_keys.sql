-- Orphan keys of the air fact with history: only days outside the default calendar can be orphans,
-- since the other dimensions are built from the same names and literals as the fact.
WITH staged AS (
    SELECT id, raw_data, pull_date FROM data_source WHERE name = 'openaq' AND json_valid(raw_data)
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
facts AS (SELECT pull_date, unnest(summary) AS s FROM groups)
SELECT 'date_key' AS column_name,
       md5(concat_ws('-', year(pull_date), month(pull_date), day(pull_date))) AS orphan_key,
       count(*) AS n_rows
FROM facts
WHERE pull_date < DATE '1998-12-30' OR pull_date >= DATE '2026-01-01'
GROUP BY pull_date
