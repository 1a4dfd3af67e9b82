SELECT * FROM raw_transactions ORDER BY ingest_date DESC, src_row DESC LIMIT 1000
