WITH changes AS (
    SELECT *, (credit_limit_amount, card_last4, expires_year, expires_month, card_on_dark_web_bool) AS tracked
    FROM accepted_card_records
    WINDOW card AS (PARTITION BY user_id, card_id ORDER BY ingest_date NULLS FIRST)
    QUALIFY row_number() OVER card = 1 OR tracked IS DISTINCT FROM lag(tracked) OVER card
)
SELECT user_id, card_id, (row_number() OVER card)::INT AS version_no, ingest_date AS valid_from,
       lead(ingest_date) OVER card AS valid_to, lead(ingest_date) OVER card IS NULL AS is_current,
       credit_limit_amount, card_last4, expires_year, expires_month, card_on_dark_web_bool
FROM changes
WINDOW card AS (PARTITION BY user_id, card_id ORDER BY ingest_date NULLS FIRST)
