SELECT src_row, lag(src_row) OVER charge AS previous_src_row, user_id, card_id, merchant_name, amount,
       transaction_datetime,
       try_cast(date_diff('minute', lag(transaction_datetime) OVER charge, transaction_datetime) AS INT)
           AS minutes_apart
FROM (SELECT DISTINCT * FROM accepted_transactions WHERE amount > 0 AND merchant_name <> 'UNKNOWN')
WINDOW charge AS (PARTITION BY ingest_date, user_id, card_id, merchant_name, amount
                  ORDER BY transaction_datetime, src_row)
QUALIFY minutes_apart <= 5
