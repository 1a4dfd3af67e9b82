WITH RECURSIVE purchases AS (
    SELECT user_id, card_id, merchant_name, avg(is_fraud::INT) OVER (PARTITION BY user_id, card_id) AS base_risk
    FROM accepted_transactions
    WHERE merchant_name <> 'UNKNOWN'
), risks (iteration, merchant_name, risk) AS (
    SELECT 1, merchant_name, avg(base_risk) FROM purchases GROUP BY merchant_name
    UNION ALL
    SELECT iteration + 1, merchant_name, avg(card_risk)
    FROM (SELECT iteration, merchant_name,
                 base_risk / 2 + avg(risk) OVER (PARTITION BY user_id, card_id) / 2 AS card_risk
          FROM purchases JOIN risks USING (merchant_name)
          WHERE iteration < 10)
    GROUP BY iteration, merchant_name
)
SELECT merchant_name, risk, count(DISTINCT (user_id, card_id)) AS card_count, count(*) AS transaction_count
FROM purchases JOIN risks USING (merchant_name)
WHERE iteration = 10
GROUP BY merchant_name, risk
