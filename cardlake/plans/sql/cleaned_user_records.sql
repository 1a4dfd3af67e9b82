-- Every record of the current and the next users feed, cleaned, judged and ranked among its duplicates.
WITH delivered AS (
    SELECT *, false AS is_next FROM raw_users
    UNION ALL BY NAME
    SELECT *, true AS is_next FROM raw_users_next
), stripped AS (
    SELECT *, list_transform([latitude, longitude, per_capita_income_zipcode, yearly_income_person, total_debt],
                             lambda text: nullif(regexp_extract(regexp_replace(text, '[^0-9.-]', '', 'g'),
                                                                '^-?([0-9]+\.?[0-9]*|\.[0-9]+)$'), '')) AS numbers,
           regexp_split_to_array(trim(person, ' '), '[\s\x0b]+') AS words,
           lower(trim(gender, ' ')) AS gender_text
    FROM delivered
), typed AS (
    SELECT is_next, src_row, user_id, trim(person, ' ') AS person_name, words[1] AS first_name, words[-1] AS last_name,
           CASE WHEN gender_text IN ('f', 'female', 'w', 'woman') THEN 'FEMALE'
                WHEN gender_text IN ('m', 'male', 'man') THEN 'MALE' ELSE 'UNKNOWN' END AS gender,
           try_cast(current_age AS INT) AS age_current,
           try_cast(regexp_extract(regexp_replace(retirement_age, '[^0-9-]', '', 'g'), '^-?[0-9]+$') AS INT)
               AS age_retirement,
           try_cast(birth_year AS INT) AS birth_year, try_cast(birth_month AS INT) AS birth_month,
           trim(address, ' ') AS address_line1, trim(city, ' ') AS city, trim(state, ' ') AS state,
           regexp_replace(zipcode, '[^0-9]', '', 'g') AS zipcode,
           CASE WHEN isfinite(try_cast(numbers[1] AS DOUBLE)) THEN try_cast(numbers[1] AS DOUBLE) END AS latitude,
           CASE WHEN isfinite(try_cast(numbers[2] AS DOUBLE)) THEN try_cast(numbers[2] AS DOUBLE) END AS longitude,
           try_cast(numbers[3] AS DECIMAL(18, 2)) AS per_capita_income_zip,
           try_cast(numbers[4] AS DECIMAL(18, 2)) AS income_yearly_person,
           try_cast(numbers[5] AS DECIMAL(18, 2)) AS total_debt,
           try_cast(fico_score AS INT) AS fico_score, try_cast(num_credit_cards AS INT) AS num_credit_cards
    FROM stripped
), in_cents AS (
    SELECT *, (total_debt::DECIMAL(30, 2) * 100)::HUGEINT AS debt_cents,
           nullif((income_yearly_person::DECIMAL(30, 2) * 100)::HUGEINT, 0) AS income_cents
    FROM typed
)
SELECT * EXCLUDE (debt_cents, income_cents),
       try_cast(age_retirement::BIGINT - age_current AS INT) AS years_to_retirement,
       try_cast((sign(debt_cents) * sign(income_cents)
                 * ((20000 * abs(debt_cents) + abs(income_cents)) // (2 * abs(income_cents))))::DECIMAL(30, 0) * 0.0001
                AS DECIMAL(18, 4)) AS debt_to_income,
       list_filter([CASE WHEN user_id IS NULL THEN 'missing_user_id' END,
                    CASE WHEN person_name IS NULL THEN 'missing_person_name' END,
                    CASE WHEN age_current NOT BETWEEN 0 AND 120 THEN 'age_current_out_of_range' END,
                    CASE WHEN fico_score NOT BETWEEN 300 AND 850 THEN 'fico_out_of_range' END,
                    CASE WHEN abs(latitude) > 90 THEN 'lat_out_of_range' END,
                    CASE WHEN abs(longitude) > 180 THEN 'lon_out_of_range' END,
                    CASE WHEN length(zipcode) < 5 THEN 'zipcode_short' END],
                   lambda code: code IS NOT NULL) AS dq_errors,
       user_id IS NOT NULL AND person_name IS NOT NULL AS accepted,
       min(src_row) OVER (PARTITION BY is_next, user_id) AS kept_src_row
FROM in_cents
