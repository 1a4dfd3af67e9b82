WITH of_users AS (
    SELECT 'transaction_user' AS check_name, user_id FROM accepted_transactions
    UNION ALL SELECT 'card_user', user_id FROM accepted_cards
)
SELECT check_name, user_id, NULL::BIGINT AS card_id, count(*) AS orphan_rows,
       EXISTS (FROM raw_users r WHERE r.user_id = o.user_id) AS parent_quarantined
FROM of_users o ANTI JOIN accepted_users USING (user_id)
GROUP BY check_name, user_id
UNION ALL
SELECT 'transaction_card', user_id, card_id, count(*),
       EXISTS (FROM raw_cards r WHERE r.user_no = t.user_id AND r.card_index = t.card_id)
FROM accepted_transactions t ANTI JOIN accepted_cards USING (user_id, card_id)
GROUP BY user_id, card_id
