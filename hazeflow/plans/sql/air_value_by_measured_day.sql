-- Readings by the day that their period begins on; the newest pull, and in it the last reading, counts.
WITH elements AS (
    SELECT r.sensor_id, d.pull_timestamp, d.id, d.pull_date, unnest(json_extract(d.raw_data, '$.results[*]')) AS e,
           generate_subscripts(json_extract(d.raw_data, '$.results[*]'), 1) AS pos
    FROM data_source d JOIN fetch_requests r ON d.request_seq = r.request_seq
    WHERE d.name = 'openaq' AND r.sensor_id IS NOT NULL AND json_valid(d.raw_data)
      AND json_type(d.raw_data, '$.results') = 'ARRAY'
),
readings AS (
    SELECT *, TRY_CAST(regexp_extract(json_extract_string(e, '$.period.datetimeFrom.local'), '^\d{4}-\d{2}-\d{2}') AS DATE) AS day
    FROM elements WHERE json_type(e, '$.value') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
)
SELECT sensor_id, day, CAST(json_extract_string(e, '$.value') AS DOUBLE) AS value,
       CAST(json_extract_string(e, '$.coverage.observedCount') AS INTEGER) AS observed_hours, pull_date
FROM readings WHERE day IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sensor_id, day ORDER BY pull_timestamp DESC, id DESC, pos DESC) = 1
