SELECT row_number() OVER (ORDER BY transaction_datetime, src_row) - 1 AS transaction_id, src_row, user_id, card_id,
       transaction_datetime, amount
FROM accepted_transactions
