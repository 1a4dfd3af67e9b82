SELECT user_id, card_id, expires_month, expires_year, cvv_len, credit_limit_amount, dq_errors AS warnings
FROM surviving_cards
WHERE accepted AND len(dq_errors) > 0
