SELECT first(src_row ORDER BY ingest_date, src_row) AS src_row, min(ingest_date) AS ingest_date, count(*) AS copies,
       * EXCLUDE (src_row, ingest_date)
FROM accepted_transactions
GROUP BY ALL
