SELECT * EXCLUDE (ingest_date), ingest_date AS updated_on
FROM accepted_card_records
QUALIFY row_number() OVER (PARTITION BY user_id, card_id ORDER BY ingest_date DESC NULLS LAST) = 1
