SELECT raw_is_fraud_, is_fraud, count(*) AS row_count
FROM cleaned_transactions
GROUP BY ALL
