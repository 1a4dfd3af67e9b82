SELECT raw.retirement_age AS raw_retirement_age, cleaned.age_retirement, count(*) AS row_count
FROM raw_users raw JOIN cleaned_user_records cleaned USING (src_row)
WHERE NOT is_next
GROUP BY ALL
