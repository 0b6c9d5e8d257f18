-- A key of every raw row from its name, context and pull date.
SELECT id,
       md5(concat_ws('-', coalesce(name, '_dbt_utils_surrogate_key_null_'),
                          coalesce(context, '_dbt_utils_surrogate_key_null_'),
                          coalesce(strftime(pull_date, '%Y-%m-%d'), '_dbt_utils_surrogate_key_null_'))) AS row_key
FROM data_source
