-- The default day dimension: 1998-12-30 up to and excluding 2026-01-01.
SELECT md5(concat_ws('-', year(d), month(d), day(d))) AS date_key,
       CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day
FROM range(DATE '1998-12-30', DATE '2026-01-01', INTERVAL 1 DAY) t(d)
