SELECT *
FROM raw_transactions
WHERE ingest_date = (SELECT max(ingest_date) FROM raw_transactions WHERE ingest_date <= DATE '2025-07-04')
