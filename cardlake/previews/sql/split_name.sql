SELECT raw.person AS raw_person, cleaned.first_name, cleaned.last_name, count(*) AS row_count
FROM raw_users raw JOIN cleaned_user_records cleaned USING (src_row)
WHERE NOT is_next
GROUP BY ALL
