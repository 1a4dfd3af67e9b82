SELECT txn_year, txn_month, mcc, count(*) AS row_count, count(DISTINCT user_no) AS user_count
FROM raw_transactions
GROUP BY ALL
