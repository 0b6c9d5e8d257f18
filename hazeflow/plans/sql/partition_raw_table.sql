-- The raw table's rows, every value unchanged, as the partitioned copy returns them.
SELECT id, name, context, raw_data, pull_date, pull_timestamp, request_seq, endpoint FROM data_source
