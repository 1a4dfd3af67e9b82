WITH rules (entity, blocking_codes, advisory_codes) AS (
    VALUES ('transactions', ['missing_user_id', 'missing_card_id', 'invalid_amount', 'missing_timestamp'], []),
           ('cards', ['missing_card_id', 'missing_user_id', 'missing_card_number', 'card_number_short'],
            ['invalid_expiry', 'invalid_cvv_len', 'credit_limit_not_numeric']),
           ('users', ['missing_user_id', 'missing_person_name'],
            ['age_current_out_of_range', 'fico_out_of_range', 'lat_out_of_range', 'lon_out_of_range', 'zipcode_short'])
), codes AS (
    SELECT entity, blocking_codes, unnest(blocking_codes || advisory_codes) AS code FROM rules
)
SELECT entity, code, list_contains(blocking_codes, code) AS blocking, count(accepted) AS checked_rows,
       count(*) FILTER (list_contains(dq_errors, code)) AS failed_rows,
       count(*) FILTER (list_intersect(dq_errors, blocking_codes) = [code]) AS sole_cause_rows
FROM codes LEFT JOIN judged_records USING (entity)
GROUP BY ALL
