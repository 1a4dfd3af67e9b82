SELECT * FROM raw_transactions
QUALIFY row_number() OVER (ORDER BY ingest_date DESC, src_row DESC) <= ceil(count(*) OVER () / 2)
