-- Distinct air endpoints per air pull date (the sketch is exact at these counts).
SELECT pull_date, count(DISTINCT endpoint) AS approx_endpoints
FROM data_source WHERE name = 'openaq'
GROUP BY pull_date
