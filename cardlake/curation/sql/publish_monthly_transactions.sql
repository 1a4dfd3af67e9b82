SELECT txn_year, txn_month, count(*) AS row_count, sum(amount)::DECIMAL(28, 2) AS net_amount,
       count(DISTINCT ingest_date) AS batch_count, max(ingest_date) AS last_ingest_date
FROM accepted_transactions
GROUP BY ALL
