SELECT raw.cvv AS raw_cvv, cleaned.cvv_digits, cleaned.cvv_len, count(*) AS row_count
FROM raw_cards raw JOIN cleaned_card_records cleaned USING (src_row)
WHERE ingest_date IS NULL
GROUP BY ALL
