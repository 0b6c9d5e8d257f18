-- Sizes of the observation and results arrays of every payload; null when absent.
SELECT id,
       CASE WHEN json_valid(raw_data) AND json_type(raw_data, '$[1]') = 'ARRAY'
            THEN CAST(json_array_length(raw_data, '$[1]') AS INTEGER) END AS n_observations,
       CASE WHEN json_valid(raw_data) AND json_type(raw_data, '$.results') = 'ARRAY'
            THEN CAST(json_array_length(raw_data, '$.results') AS INTEGER) END AS n_results
FROM data_source
