SELECT raw.total_debt AS raw_total_debt, raw.yearly_income_person AS raw_yearly_income_person, cleaned.debt_to_income,
       count(*) AS row_count
FROM raw_users raw JOIN cleaned_user_records cleaned USING (src_row)
WHERE NOT is_next
GROUP BY ALL
