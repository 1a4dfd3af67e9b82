SELECT user_id, card_id, transaction_datetime, merchant_name, amount, src_row, is_fraud, errors,
       min(ingest_date) OVER identity AS first_ingest_date, ingest_date AS last_ingest_date,
       count(DISTINCT is_fraud) OVER identity > 1 AS label_changed
FROM accepted_transactions
WINDOW identity AS (PARTITION BY user_id, card_id, transaction_datetime, merchant_name, amount)
QUALIFY row_number() OVER (identity ORDER BY ingest_date DESC, src_row DESC) = 1
