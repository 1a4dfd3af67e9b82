SELECT raw.card_number AS raw_card_number, cleaned.card_number, cleaned.card_last4, cleaned.card_bin6,
       count(*) AS row_count
FROM raw_cards raw JOIN cleaned_card_records cleaned USING (src_row)
WHERE ingest_date IS NULL
GROUP BY ALL
