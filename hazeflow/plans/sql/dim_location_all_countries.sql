-- A location per country and aggregate, keyed by name and capital as stored.
SELECT md5(concat_ws('-', coalesce(country, '_dbt_utils_surrogate_key_null_'),
                          coalesce(capital_city, '_dbt_utils_surrogate_key_null_'))) AS location_key,
       country, capital_city
FROM countries
