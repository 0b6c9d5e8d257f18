-- The single literal pollutant (micro sign and superscript three).
SELECT md5('pm25-µg/m³') AS parameter_key, 'pm25' AS name, 'µg/m³' AS units
