SELECT src_row, user_id, person_name, age_current, fico_score, zipcode, dq_errors
FROM surviving_users
WHERE NOT accepted
