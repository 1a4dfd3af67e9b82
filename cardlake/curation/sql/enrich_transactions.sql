SELECT src_row, t.user_id, t.card_id, transaction_datetime, amount, use_chip, merchant_name, merchant_state, mcc,
       is_fraud, c.user_id IS NOT NULL AS card_found, card_provider, card_type, credit_limit_amount,
       u.user_id IS NOT NULL AS user_found, gender, fico_score, state AS home_state,
       upper(nullif(nullif(merchant_state, ''), 'UNKNOWN')) <> upper(nullif(state, '')) AS out_of_state
FROM accepted_transactions t
LEFT JOIN accepted_cards c ON c.user_id = t.user_id AND c.card_id = t.card_id
LEFT JOIN accepted_users u ON u.user_id = t.user_id
