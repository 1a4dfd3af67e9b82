WITH merchants AS (
    SELECT upper(merchant_state) AS merchant_state, merchant_name, sum(amount)::DECIMAL(28, 2) AS spend,
           count(*) AS transaction_count
    FROM accepted_transactions
    WHERE amount > 0 AND merchant_name <> 'UNKNOWN'
    GROUP BY ALL
)
SELECT merchant_state,
       (row_number() OVER (PARTITION BY merchant_state ORDER BY spend DESC, merchant_name))::INT AS merchant_rank,
       merchant_name, spend, transaction_count, spend / sum(spend) OVER (PARTITION BY merchant_state) AS state_share
FROM merchants
QUALIFY merchant_rank <= 10
