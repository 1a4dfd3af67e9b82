SELECT user_id, age_current, fico_score, latitude, longitude, zipcode, dq_errors AS warnings
FROM surviving_users
WHERE accepted AND len(dq_errors) > 0
