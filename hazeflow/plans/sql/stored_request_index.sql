-- Unbroken runs of stored request numbers.
WITH numbers AS (SELECT request_seq, count(*) AS n FROM data_source WHERE request_seq IS NOT NULL GROUP BY request_seq),
runs AS (SELECT *, request_seq - row_number() OVER (ORDER BY request_seq) AS run FROM numbers)
SELECT min(request_seq) AS first_seq, max(request_seq) AS last_seq, CAST(sum(n) AS BIGINT) AS n_rows FROM runs GROUP BY run
