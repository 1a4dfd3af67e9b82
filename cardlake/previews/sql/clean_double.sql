SELECT raw.latitude AS raw_latitude, cleaned.latitude, count(*) AS row_count
FROM raw_users raw JOIN cleaned_user_records cleaned USING (src_row)
WHERE NOT is_next
GROUP BY ALL
