SELECT use_chip, mcc, weekday, hour, count(*) AS transaction_count, count(*) FILTER (is_fraud) AS fraud_count,
       avg(is_fraud::INT) AS fraud_rate, sum(amount)::DECIMAL(28, 2) AS net_amount,
       coalesce(sum(amount) FILTER (is_fraud), 0)::DECIMAL(28, 2) AS fraud_amount
FROM accepted_transactions
GROUP BY CUBE (use_chip, mcc, weekday, hour)
HAVING count(*) > 0
