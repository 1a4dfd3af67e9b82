WITH named AS (
    SELECT merchant_name, user_id, transaction_datetime, nullif(mcc, 'UNKNOWN') AS category,
           nullif(nullif(upper(merchant_city), ''), 'UNKNOWN') AS city,
           count(category) OVER (PARTITION BY merchant_name, category) AS category_rows,
           count(city) OVER (PARTITION BY merchant_name, city) AS city_rows
    FROM accepted_transactions
    WHERE merchant_name <> 'UNKNOWN'
)
SELECT merchant_name, first(category ORDER BY category_rows DESC, category) AS mcc,
       first(city ORDER BY city_rows DESC, city) AS main_city, count(DISTINCT category) AS mcc_count,
       count(DISTINCT city) AS city_count, count(*) AS transaction_count, count(DISTINCT user_id) AS user_count,
       min(transaction_datetime) AS first_seen, max(transaction_datetime) AS last_seen
FROM named
GROUP BY merchant_name
