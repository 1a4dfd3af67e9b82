-- The card records that pass the blocking rules, duplicates included, in the standardized columns.
SELECT user_id, card_id, coalesce(card_provider, 'UNKNOWN') AS card_provider,
       coalesce(card_type, 'UNKNOWN') AS card_type, card_number, card_last4, card_bin6, created_at, created_at_year,
       created_at_month, credit_limit_amount, cards_issued_int, has_chip_bool, card_on_dark_web_bool, cvv_digits,
       cvv_len, expires_month, expires_year, year_pin_last_changed_int, ingest_date, src_row, kept_src_row
FROM cleaned_card_records
WHERE accepted
