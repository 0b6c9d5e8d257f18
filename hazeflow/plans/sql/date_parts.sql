-- Calendar parts and unpadded day key of every distinct pull date.
SELECT pull_date, CAST(year(pull_date) AS INTEGER) AS year, CAST(month(pull_date) AS INTEGER) AS month,
       CAST(day(pull_date) AS INTEGER) AS day,
       md5(concat_ws('-', year(pull_date), month(pull_date), day(pull_date))) AS date_key
FROM (SELECT DISTINCT pull_date FROM data_source)
