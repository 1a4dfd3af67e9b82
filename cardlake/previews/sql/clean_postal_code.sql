SELECT raw.zipcode AS raw_zipcode, cleaned.zipcode, count(*) AS row_count
FROM raw_users raw JOIN cleaned_user_records cleaned USING (src_row)
WHERE NOT is_next
GROUP BY ALL
