-- Each air request's one-day window for the newest air run date.
SELECT request_seq,
       strftime((SELECT max(run_date) FROM fetch_requests WHERE source = 'openaq') - 1, '%Y-%m-%d') AS datetime_from,
       strftime((SELECT max(run_date) FROM fetch_requests WHERE source = 'openaq'), '%Y-%m-%d') AS datetime_to,
       params.format AS format, params.date AS date, params.per_page AS per_page
FROM fetch_requests
WHERE source = 'openaq'
