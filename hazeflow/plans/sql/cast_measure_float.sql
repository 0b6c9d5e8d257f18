-- Percentage and exposure observations as doubles; JSON null becomes null.
WITH obs AS (
    SELECT id, generate_subscripts(json_extract(raw_data, '$[1][*]'), 1) - 1 AS pos,
           unnest(json_extract(raw_data, '$[1][*]')) AS e
    FROM data_source
    WHERE name = 'world bank' AND json_valid(raw_data) AND json_type(raw_data, '$[1]') = 'ARRAY'
      AND context IN ('urban population percentage', 'rural population percentage',
                      'largest city population percentage', 'air pollution mean annual exposure')
)
SELECT id, CAST(pos AS INTEGER) AS pos, TRY_CAST(json_extract_string(e, '$.value') AS DOUBLE) AS value_double
FROM obs
