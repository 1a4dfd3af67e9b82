SELECT * EXCLUDE (ingest_date) FROM accepted_card_records WHERE ingest_date IS NULL
