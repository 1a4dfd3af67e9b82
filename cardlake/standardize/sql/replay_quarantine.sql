SELECT t.* EXCLUDE (accepted, dq_errors, ingest_date) REPLACE (only_card.card_id AS card_id)
FROM projected_transactions t
JOIN (SELECT user_id, min(card_id) AS card_id FROM accepted_cards GROUP BY user_id HAVING count(*) = 1) only_card
    ON only_card.user_id = t.user_id
WHERE dq_errors = ['missing_card_id']
