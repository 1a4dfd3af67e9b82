-- Every raw transaction with its cleaned values and the codes of the rules it breaks.
WITH parsed AS (
    SELECT src_row, ingest_date, amount AS raw_amount, txn_time AS raw_txn_time,
           txn_year AS raw_txn_year, txn_month AS raw_txn_month, txn_day AS raw_txn_day,
           use_chip AS raw_use_chip, errors_ AS raw_errors_, is_fraud_ AS raw_is_fraud_,
           user_no AS user_id, card_index AS card_id,
           try_cast(txn_year AS INT) AS txn_year, try_cast(txn_month AS INT) AS txn_month,
           try_cast(txn_day AS INT) AS txn_day, trim(txn_time, ' ') AS txn_time,
           ('0' || regexp_extract(txn_time, '^[\s\x0b]*([0-9]{1,2})', 1))::INT AS hour_part,
           ('0' || regexp_extract(txn_time, '^[\s\x0b]*[0-9]{1,2}:([0-9]{2})', 1))::INT AS minute_part,
           regexp_replace(amount, '[^0-9.-]', '', 'g') AS amount_text,
           ' ' || regexp_replace(lower(use_chip), '[^\pL\p{Nd}_ ]', ' # ', 'g') || ' ' AS channel_words,
           merchant_name::VARCHAR AS merchant_name, trim(merchant_city, ' ') AS merchant_city,
           trim(merchant_state, ' ') AS merchant_state,
           CASE WHEN isfinite(zip) THEN printf('%.0f', trunc(abs(zip))) END AS zipcode,
           mcc::VARCHAR AS mcc,
           coalesce(lower(trim(is_fraud_, ' ')) IN ('1', 'true', 'y', 'yes', 't'), false) AS is_fraud,
           coalesce(nullif(trim(errors_, ' '), ''), 'NONE') AS errors
    FROM raw_transactions
), typed AS (
    SELECT * EXCLUDE (hour_part, minute_part, amount_text, channel_words),
           CASE WHEN regexp_full_match(amount_text, '-?([0-9]+\.?[0-9]*|\.[0-9]+)')
                THEN try_cast(amount_text AS DECIMAL(18, 2)) END AS amount,
           CASE WHEN txn_year BETWEEN 1000 AND 9999 AND txn_month BETWEEN 1 AND 12 AND txn_day BETWEEN 1 AND 31
                     AND hour_part < 24 AND minute_part < 60
                THEN try_cast(printf('%d-%02d-%02d %02d:%02d:00', txn_year, txn_month, txn_day, hour_part, minute_part)
                              AS TIMESTAMP) END AS transaction_datetime,
           CASE WHEN regexp_matches(channel_words, ' (swipe|swiped|magstripe|mag|msr) ') THEN 'SWIPE'
                WHEN regexp_matches(channel_words, ' (chip|emv|insert) ') THEN 'CHIP'
                WHEN regexp_matches(channel_words, ' (online|ecom|keyed|notchip|not_chip|card not present) ')
                    THEN 'ONLINE'
                ELSE 'UNKNOWN' END AS use_chip
    FROM parsed
)
SELECT *,
       list_filter([CASE WHEN user_id IS NULL THEN 'missing_user_id' END,
                    CASE WHEN card_id IS NULL THEN 'missing_card_id' END,
                    CASE WHEN amount IS NULL OR amount = 0 THEN 'invalid_amount' END,
                    CASE WHEN transaction_datetime IS NULL THEN 'missing_timestamp' END],
                   lambda code: code IS NOT NULL) AS dq_errors,
       len(dq_errors) = 0 AS accepted
FROM typed
