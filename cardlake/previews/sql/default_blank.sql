SELECT raw_errors_, errors, count(*) AS row_count
FROM cleaned_transactions
GROUP BY ALL
