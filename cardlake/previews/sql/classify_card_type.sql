SELECT raw.card_type AS raw_card_type, cleaned.card_type, count(*) AS row_count
FROM raw_cards raw JOIN cleaned_card_records cleaned USING (src_row)
WHERE ingest_date IS NULL
GROUP BY ALL
