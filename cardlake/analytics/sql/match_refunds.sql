SELECT r.src_row, r.user_id, r.card_id, r.merchant_name, r.amount, r.transaction_datetime,
       p.src_row AS purchase_src_row,
       date_diff('minute', p.transaction_datetime, r.transaction_datetime)::INT AS minutes_after
FROM accepted_transactions r
LEFT JOIN accepted_transactions p
    ON p.user_id = r.user_id AND p.card_id = r.card_id AND p.merchant_name = r.merchant_name AND p.amount = -r.amount
   AND p.merchant_name <> 'UNKNOWN'
   AND p.transaction_datetime BETWEEN r.transaction_datetime - INTERVAL 30 DAYS AND r.transaction_datetime
WHERE r.amount < 0
QUALIFY row_number() OVER (PARTITION BY r.src_row ORDER BY p.transaction_datetime DESC, p.src_row) = 1
