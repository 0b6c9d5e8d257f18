-- Indicator fact for the newest indicator pull date: one row per observation year.
WITH day AS (
    SELECT max(pull_date) AS d FROM data_source WHERE name = 'world bank'
),
staged AS (
    SELECT s.context, s.raw_data
    FROM data_source s, day
    WHERE s.name = 'world bank' AND s.pull_date = day.d AND json_valid(s.raw_data)
),
obs AS (
    SELECT context, unnest(json_extract(raw_data, '$[1][*]')) AS e
    FROM staged
    WHERE json_type(raw_data, '$[1]') = 'ARRAY'
),
vals AS (
    SELECT context, json_extract_string(e, '$.date') AS year_text,
           TRY_CAST(json_extract_string(e, '$.value') AS DECIMAL(38, 9)) AS num,
           TRY_CAST(json_extract_string(e, '$.value') AS DOUBLE) AS dbl
    FROM obs
),
wide AS (
    SELECT year_text,
        CAST(round(min(CASE WHEN context = 'total population' THEN num END)) AS BIGINT) AS total_population,
        CAST(round(min(CASE WHEN context = 'total urban population' THEN num END)) AS BIGINT) AS urban_population,
        CAST(round(min(CASE WHEN context = 'total rural population' THEN num END)) AS BIGINT) AS rural_population,
        CAST(round(min(CASE WHEN context = 'largest city population' THEN num END)) AS BIGINT) AS largest_city_population,
        min(CASE WHEN context = 'urban population percentage' THEN dbl END) AS urban_population_percent,
        min(CASE WHEN context = 'rural population percentage' THEN dbl END) AS rural_population_percent,
        min(CASE WHEN context = 'largest city population percentage' THEN dbl END) AS largest_city_population_percent,
        min(CASE WHEN context = 'air pollution mean annual exposure' THEN dbl END) AS air_pollution_pm25
    FROM vals
    GROUP BY year_text
)
SELECT
    md5(concat_ws('-', coalesce(year_text, '_dbt_utils_surrogate_key_null_'), 'world bank')) AS urban_key,
    md5(concat_ws('-', coalesce(year_text, '_dbt_utils_surrogate_key_null_'), '1', '1')) AS date_key,
    md5('world bank') AS source_key,
    md5('indonesia-jakarta') AS location_key,
    total_population, urban_population, rural_population, largest_city_population,
    urban_population_percent, rural_population_percent, largest_city_population_percent,
    air_pollution_pm25
FROM wide
