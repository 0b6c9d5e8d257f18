-- Stored rows dated differently from their request's run date.
SELECT d.id, d.request_seq, r.run_date, d.pull_date, d.pull_timestamp
FROM data_source d JOIN fetch_requests r ON d.request_seq = r.request_seq
WHERE r.run_date <> d.pull_date
