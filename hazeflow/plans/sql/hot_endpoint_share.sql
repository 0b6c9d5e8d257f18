-- The ten busiest endpoints and their share of all raw rows.
WITH c AS (
    SELECT endpoint, count(*) AS n_rows FROM data_source WHERE endpoint IS NOT NULL GROUP BY endpoint
)
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, endpoint ASC) AS INTEGER) AS rank, endpoint, n_rows,
       n_rows / (SELECT count(*) FROM data_source) AS share
FROM c
ORDER BY n_rows DESC, endpoint ASC
LIMIT 10
