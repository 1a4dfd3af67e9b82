SELECT raw.expires AS raw_expires, cleaned.expires_month, cleaned.expires_year, count(*) AS row_count
FROM raw_cards raw JOIN cleaned_card_records cleaned USING (src_row)
WHERE ingest_date IS NULL
GROUP BY ALL
