-- Day dimension covering every air pull date and 1 January of every four-digit indicator year.
WITH obs AS (
    SELECT unnest(json_extract(raw_data, '$[1][*]')) AS e
    FROM data_source
    WHERE name = 'world bank' AND json_valid(raw_data) AND json_type(raw_data, '$[1]') = 'ARRAY'
),
needed AS (
    SELECT pull_date AS d FROM data_source WHERE name = 'openaq' AND pull_date IS NOT NULL
    UNION ALL
    SELECT make_date(CAST(json_extract_string(e, '$.date') AS INTEGER), 1, 1)
    FROM obs WHERE regexp_full_match(json_extract_string(e, '$.date'), '[0-9]{4}')
),
b AS (
    SELECT least(DATE '1998-12-30', coalesce(min(d), DATE '1998-12-30')) AS s,
           greatest(DATE '2025-12-31', coalesce(max(d), DATE '2025-12-31')) AS e
    FROM needed
)
SELECT md5(concat_ws('-', year(d), month(d), day(d))) AS date_key,
       CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day
FROM b, range(b.s, b.e + 1, INTERVAL 1 DAY) t(d)
