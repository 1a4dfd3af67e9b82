SELECT src_row, user_id, card_id, amount, transaction_datetime, txn_time, merchant_city, dq_errors
FROM cleaned_transactions
WHERE NOT accepted
