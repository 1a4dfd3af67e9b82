SELECT raw.retirement_age AS raw_retirement_age, raw.current_age AS raw_current_age, cleaned.years_to_retirement,
       count(*) AS row_count
FROM raw_users raw JOIN cleaned_user_records cleaned USING (src_row)
WHERE NOT is_next
GROUP BY ALL
