SELECT * FROM cleaned_card_records WHERE ingest_date IS NULL AND src_row = kept_src_row
