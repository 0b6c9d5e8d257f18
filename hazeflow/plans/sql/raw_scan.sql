-- The raw table unchanged.
SELECT id, name, type, context, raw_data, pull_date, pull_timestamp, request_seq, endpoint FROM data_source
