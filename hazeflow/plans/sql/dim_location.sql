-- The single literal location.
SELECT md5('indonesia-jakarta') AS location_key, 'indonesia' AS country, 'jakarta' AS capital_city
