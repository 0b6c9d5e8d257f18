-- The newest day's indicator fact with the country (iso3) in the grain.
WITH day AS (SELECT max(pull_date) AS d FROM data_source WHERE name = 'world bank'),
obs AS (
    SELECT s.context, unnest(json_extract(s.raw_data, '$[1][*]')) AS e
    FROM data_source s, day
    WHERE s.name = 'world bank' AND s.pull_date = day.d AND json_valid(s.raw_data)
      AND json_type(s.raw_data, '$[1]') = 'ARRAY'
),
vals AS (
    SELECT context, json_extract_string(e, '$.countryiso3code') AS iso3, json_extract_string(e, '$.date') AS year_text,
           TRY_CAST(json_extract_string(e, '$.value') AS DECIMAL(38, 9)) AS num,
           TRY_CAST(json_extract_string(e, '$.value') AS DOUBLE) AS dbl
    FROM obs
),
wide AS (
    SELECT iso3, year_text,
        CAST(round(min(CASE WHEN context = 'total population' THEN num END)) AS BIGINT) AS total_population,
        CAST(round(min(CASE WHEN context = 'total urban population' THEN num END)) AS BIGINT) AS urban_population,
        CAST(round(min(CASE WHEN context = 'total rural population' THEN num END)) AS BIGINT) AS rural_population,
        CAST(round(min(CASE WHEN context = 'largest city population' THEN num END)) AS BIGINT) AS largest_city_population,
        min(CASE WHEN context = 'urban population percentage' THEN dbl END) AS urban_population_percent,
        min(CASE WHEN context = 'rural population percentage' THEN dbl END) AS rural_population_percent,
        min(CASE WHEN context = 'largest city population percentage' THEN dbl END) AS largest_city_population_percent,
        min(CASE WHEN context = 'air pollution mean annual exposure' THEN dbl END) AS air_pollution_pm25
    FROM vals GROUP BY iso3, year_text
)
SELECT w.iso3,
    md5(concat_ws('-', coalesce(w.year_text, '_dbt_utils_surrogate_key_null_'), 'world bank',
                       coalesce(w.iso3, '_dbt_utils_surrogate_key_null_'))) AS urban_key,
    md5(concat_ws('-', coalesce(w.year_text, '_dbt_utils_surrogate_key_null_'), '1', '1')) AS date_key,
    md5('world bank') AS source_key,
    CASE WHEN c.iso3 IS NOT NULL THEN md5(concat_ws('-', coalesce(c.country, '_dbt_utils_surrogate_key_null_'),
                                                   coalesce(c.capital_city, '_dbt_utils_surrogate_key_null_'))) END AS location_key,
    total_population, urban_population, rural_population, largest_city_population,
    urban_population_percent, rural_population_percent, largest_city_population_percent, air_pollution_pm25
FROM wide w LEFT JOIN countries c ON c.iso3 = w.iso3
