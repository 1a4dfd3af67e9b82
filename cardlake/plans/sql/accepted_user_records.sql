-- The accepted users of the current and the next feed.
SELECT is_next, user_id, person_name, first_name, last_name, gender, age_current, age_retirement, years_to_retirement,
       birth_year, birth_month, address_line1, city, state, zipcode, latitude, longitude, per_capita_income_zip,
       income_yearly_person, total_debt, debt_to_income, fico_score, num_credit_cards
FROM cleaned_user_records
WHERE accepted AND src_row = kept_src_row
