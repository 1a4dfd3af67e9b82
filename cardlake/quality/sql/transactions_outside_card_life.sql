WITH compared AS (
    SELECT *,
           CASE WHEN created_at_month BETWEEN 1 AND 12
                THEN (created_at_year - txn_year) * 12 + created_at_month - txn_month END AS months_early,
           CASE WHEN expires_month BETWEEN 1 AND 12
                THEN (txn_year - expires_year) * 12 + txn_month - expires_month END AS months_late
    FROM accepted_transactions JOIN accepted_cards USING (user_id, card_id)
)
SELECT src_row, user_id, card_id, transaction_datetime, amount,
       if(months_early > 0, 'before_opening', 'after_expiry') AS reason,
       if(months_early > 0, months_early, months_late) AS months_outside
FROM compared
WHERE months_early > 0 OR months_late > 0
