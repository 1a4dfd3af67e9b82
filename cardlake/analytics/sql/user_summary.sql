WITH held AS (
    SELECT user_id, count(card_id) AS card_count,
           coalesce(sum(credit_limit_amount), 0)::DECIMAL(28, 2) AS total_credit_limit,
           count(*) FILTER (card_on_dark_web_bool) AS dark_web_cards
    FROM accepted_users LEFT JOIN accepted_cards USING (user_id)
    GROUP BY user_id
)
SELECT held.*, count(src_row) AS transaction_count,
       coalesce(sum(amount) FILTER (amount > 0), 0)::DECIMAL(28, 2) AS spend,
       coalesce(-sum(amount) FILTER (amount < 0), 0)::DECIMAL(28, 2) AS refunds,
       count(*) FILTER (is_fraud) AS fraud_count, count(DISTINCT nullif(merchant_name, 'UNKNOWN')) AS merchant_count,
       max(transaction_datetime) AS last_transaction
FROM held LEFT JOIN accepted_transactions USING (user_id)
GROUP BY ALL
