WITH months AS (
    SELECT user_id, card_id, txn_year, txn_month, count(*) AS transaction_count,
           sum(amount)::DECIMAL(28, 2) AS net_amount, credit_limit_amount
    FROM accepted_transactions JOIN accepted_cards USING (user_id, card_id)
    GROUP BY ALL
)
SELECT m.*, CASE WHEN m.credit_limit_amount > 0 THEN m.net_amount / m.credit_limit_amount END AS utilization,
       coalesce(before.net_amount, 0) AS previous_net_amount
FROM months m
LEFT JOIN months before
    ON before.user_id = m.user_id AND before.card_id = m.card_id
   AND before.txn_year * 12 + before.txn_month + 1 = m.txn_year * 12 + m.txn_month
