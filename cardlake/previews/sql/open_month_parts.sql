SELECT raw.acct_open_date AS raw_acct_open_date, cleaned.created_at, cleaned.created_at_year,
       cleaned.created_at_month, count(*) AS row_count
FROM raw_cards raw JOIN cleaned_card_records cleaned USING (src_row)
WHERE ingest_date IS NULL
GROUP BY ALL
