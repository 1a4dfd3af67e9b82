SELECT raw_amount, amount, count(*) AS row_count
FROM cleaned_transactions
GROUP BY ALL
