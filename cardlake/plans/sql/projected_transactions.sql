-- Every raw transaction in the standardized columns, defaults applied.
SELECT accepted, dq_errors, src_row, ingest_date, user_id, card_id, transaction_datetime, txn_year, txn_month, txn_day,
       hour(transaction_datetime)::INT AS hour, strftime(transaction_datetime, '%a') AS weekday, amount, use_chip,
       coalesce(merchant_name, 'UNKNOWN') AS merchant_name, coalesce(merchant_city, 'UNKNOWN') AS merchant_city,
       coalesce(merchant_state, 'UNKNOWN') AS merchant_state, coalesce(zipcode, '') AS zipcode,
       coalesce(mcc, 'UNKNOWN') AS mcc, is_fraud, errors
FROM cleaned_transactions
