SELECT raw_txn_year, raw_txn_month, raw_txn_day, hour(transaction_datetime)::INT AS hour,
       strftime(transaction_datetime, '%a') AS weekday, count(*) AS row_count
FROM cleaned_transactions
GROUP BY ALL
