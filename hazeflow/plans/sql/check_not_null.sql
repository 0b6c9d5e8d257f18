-- Raw rows with a null id or a null payload.
SELECT id, 'id' AS column_name FROM data_source WHERE id IS NULL
UNION ALL
SELECT id, 'raw_data' AS column_name FROM data_source WHERE raw_data IS NULL
