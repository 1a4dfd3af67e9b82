SELECT ingest_date, count(*) FILTER (lag < 0) AS future_rows, count(*) FILTER (lag BETWEEN 0 AND 7) AS on_time_rows,
       count(*) FILTER (lag > 7) AS late_rows, coalesce(sum(amount) FILTER (lag > 7), 0)::DECIMAL(28, 2) AS late_amount,
       count(DISTINCT transaction_datetime::DATE) FILTER (lag > 7) AS late_days, max(lag)::INT AS max_lag_days
FROM (SELECT *, ingest_date - transaction_datetime::DATE AS lag FROM accepted_transactions)
GROUP BY ingest_date
