-- Numeric minimum per pull date and observation year of each listed context.
WITH obs AS (
    SELECT pull_date, context, unnest(json_extract(raw_data, '$[1][*]')) AS e
    FROM data_source
    WHERE name = 'world bank' AND json_valid(raw_data) AND json_type(raw_data, '$[1]') = 'ARRAY'
),
v AS (
    SELECT pull_date, context, json_extract_string(e, '$.date') AS year_text,
           TRY_CAST(json_extract_string(e, '$.value') AS DOUBLE) AS x
    FROM obs
)
SELECT pull_date, year_text,
    min(CASE WHEN context = 'total population' THEN x END) AS m1,
    min(CASE WHEN context = 'total urban population' THEN x END) AS m2,
    min(CASE WHEN context = 'total rural population' THEN x END) AS m3,
    min(CASE WHEN context = 'largest city population' THEN x END) AS m4,
    min(CASE WHEN context = 'urban population percentage' THEN x END) AS m5,
    min(CASE WHEN context = 'rural population percentage' THEN x END) AS m6,
    min(CASE WHEN context = 'largest city population percentage' THEN x END) AS m7,
    min(CASE WHEN context = 'air pollution mean annual exposure' THEN x END) AS m8
FROM v
GROUP BY pull_date, year_text
