SELECT raw_use_chip, use_chip, count(*) AS row_count
FROM cleaned_transactions
GROUP BY ALL
