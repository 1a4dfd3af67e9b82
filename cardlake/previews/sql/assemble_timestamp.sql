SELECT raw_txn_year, raw_txn_month, raw_txn_day, raw_txn_time, transaction_datetime, count(*) AS row_count
FROM cleaned_transactions
GROUP BY ALL
