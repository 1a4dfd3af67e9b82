-- Every record of the snapshot (null ingest_date) and of the later drops, cleaned, judged and deduplicated.
WITH delivered AS (
    SELECT *, NULL::DATE AS ingest_date FROM raw_cards
    UNION ALL BY NAME
    SELECT * FROM card_updates
), stripped AS (
    SELECT *, regexp_replace(card_number, '[^0-9]', '', 'g') AS digits,
           regexp_replace(expires, '[^0-9/]', '', 'g') AS expiry_text,
           replace(trim(acct_open_date, ' '), '-', '/') AS opening_text,
           regexp_extract(expiry_text, '/([0-9]{2,4})$', 1) AS expiry_year_text,
           regexp_extract(opening_text, '/([0-9]{2,4})$', 1) AS opening_year_text,
           regexp_replace(credit_limit, '[^0-9.-]', '', 'g') AS limit_text,
           lower(trim(card_type, ' ')) AS type_text
    FROM delivered
), typed AS (
    SELECT src_row, ingest_date, user_no AS user_id, card_index AS card_id,
           list_reduce(list_transform(string_split(lower(trim(card_brand, ' ')), ' '),
                                      lambda word: upper(word[1]) || word[2:]),
                       lambda a, b: a || ' ' || b) AS card_provider,
           CASE WHEN type_text LIKE 'cred%' THEN 'CREDIT' WHEN type_text LIKE 'deb%' THEN 'DEBIT'
                WHEN type_text LIKE 'pre%' THEN 'PREPAID' ELSE upper(trim(card_type, ' ')) END AS card_type,
           digits AS card_number,
           CASE WHEN length(digits) >= 4 THEN right(digits, 4) END AS card_last4,
           CASE WHEN length(digits) >= 6 THEN left(digits, 6) END AS card_bin6,
           try_cast(opening_year_text AS INT) + if(length(opening_year_text) = 2, 2000, 0) AS created_at_year,
           try_cast(regexp_extract(opening_text, '^([0-9]{1,2})', 1) AS INT) AS created_at_month,
           CASE WHEN regexp_full_match(limit_text, '-?([0-9]+\.?[0-9]*|\.[0-9]+)')
                THEN try_cast(limit_text AS DECIMAL(18, 2)) END AS credit_limit_amount,
           try_cast(regexp_replace(cards_issued, '[^0-9]', '', 'g') AS INT) AS cards_issued_int,
           CASE WHEN lower(trim(has_chip, ' ')) IN ('y', 'yes', 'true', '1') THEN true
                WHEN lower(trim(has_chip, ' ')) IN ('n', 'no', 'false', '0') THEN false END AS has_chip_bool,
           CASE WHEN lower(trim(card_on_dark_web, ' ')) IN ('y', 'yes', 'true', '1') THEN true
                WHEN lower(trim(card_on_dark_web, ' ')) IN ('n', 'no', 'false', '0') THEN false
           END AS card_on_dark_web_bool,
           regexp_replace(cvv, '[^0-9]', '', 'g') AS cvv_digits,
           length(regexp_replace(cvv, '[^0-9]', '', 'g'))::INT AS cvv_len,
           try_cast(regexp_extract(expiry_text, '^([0-9]{1,2})', 1) AS INT) AS expires_month,
           try_cast(expiry_year_text AS INT) + if(length(expiry_year_text) = 2, 2000, 0) AS expires_year,
           try_cast(regexp_replace(year_pin_last_changed, '[^0-9]', '', 'g') AS INT) AS year_pin_last_changed_int
    FROM stripped
)
SELECT *, created_at_year || '-' || lpad(created_at_month::VARCHAR, 2, '0') AS created_at,
       list_filter([CASE WHEN card_id IS NULL THEN 'missing_card_id' END,
                    CASE WHEN user_id IS NULL THEN 'missing_user_id' END,
                    CASE WHEN card_number IS NULL THEN 'missing_card_number' END,
                    CASE WHEN length(card_number) < 4 THEN 'card_number_short' END,
                    CASE WHEN (expires_month BETWEEN 1 AND 12 AND expires_year >= 2000) IS NOT TRUE
                         THEN 'invalid_expiry' END,
                    CASE WHEN (cvv_len BETWEEN 3 AND 4) IS NOT TRUE THEN 'invalid_cvv_len' END,
                    CASE WHEN credit_limit_amount IS NULL THEN 'credit_limit_not_numeric' END],
                   lambda code: code IS NOT NULL) AS dq_errors,
       (user_id IS NOT NULL AND card_id IS NOT NULL AND length(card_number) >= 4) IS TRUE AS accepted,
       first_value(src_row) OVER (PARTITION BY ingest_date, user_id, card_id
                                  ORDER BY created_at DESC NULLS LAST, src_row) AS kept_src_row
FROM typed
