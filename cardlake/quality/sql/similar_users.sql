-- DuckDB counts edits in bytes, so each pair's code points are first renamed to single bytes.
WITH people AS (
    SELECT user_id, birth_year, birth_month, left(zipcode, 5) AS area,
           trim(regexp_replace(lower(person_name), '[\s\x0b]+', ' ', 'g'), ' ') AS name
    FROM accepted_users
    WHERE length(zipcode) >= 5
), pairs AS (
    SELECT a.user_id AS user_id_a, b.user_id AS user_id_b, a.name AS name_a, b.name AS name_b,
           array_to_string(list_distinct(regexp_extract_all(a.name || b.name, '(?s).')), '') AS alphabet,
           array_to_string([chr(code::INT) FOR code IN range(1, length(alphabet) + 1)], '') AS bytes
    FROM people a JOIN people b USING (birth_year, birth_month, area)
    WHERE a.user_id < b.user_id AND a.name <> '' AND b.name <> ''
)
SELECT user_id_a, user_id_b,
       levenshtein(translate(name_a, alphabet, bytes), translate(name_b, alphabet, bytes))::INT AS distance
FROM pairs
WHERE distance <= 2
