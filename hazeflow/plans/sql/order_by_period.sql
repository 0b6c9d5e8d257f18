-- The newest day's indicator fact ranked by observation year text, nulls first.
WITH day AS (SELECT max(pull_date) AS d FROM data_source WHERE name = 'world bank'),
obs AS (
    SELECT s.context, unnest(json_extract(s.raw_data, '$[1][*]')) AS e
    FROM data_source s, day
    WHERE s.name = 'world bank' AND s.pull_date = day.d AND json_valid(s.raw_data)
      AND json_type(s.raw_data, '$[1]') = 'ARRAY'
),
wide AS (
    SELECT json_extract_string(e, '$.date') AS year_text,
           CAST(round(min(CASE WHEN context = 'total population'
                               THEN TRY_CAST(json_extract_string(e, '$.value') AS DECIMAL(38, 9)) END)) AS BIGINT) AS total_population,
           min(CASE WHEN context = 'urban population percentage'
                    THEN TRY_CAST(json_extract_string(e, '$.value') AS DOUBLE) END) AS urban_population_percent
    FROM obs GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY year_text ASC NULLS FIRST) AS INTEGER) AS rank, year_text,
       md5(concat_ws('-', coalesce(year_text, '_dbt_utils_surrogate_key_null_'), 'world bank')) AS urban_key,
       total_population, urban_population_percent
FROM wide
