-- The accepted record of each card in the snapshot (null ingest_date) and in each drop.
SELECT * EXCLUDE (src_row, kept_src_row) FROM valid_card_records WHERE src_row = kept_src_row
