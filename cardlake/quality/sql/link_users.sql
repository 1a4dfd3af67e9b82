WITH RECURSIVE traits AS (
    SELECT user_id, [trim(regexp_replace(lower(person_name), '[\s\x0b]+', ' ', 'g'), ' '), birth_year::VARCHAR,
                     birth_month::VARCHAR] AS trait
    FROM accepted_users
    UNION ALL
    SELECT user_id, [trim(regexp_replace(lower(address_line1), '[\s\x0b]+', ' ', 'g'), ' '), zipcode]
    FROM accepted_users
    UNION ALL
    SELECT user_id, [card_number]
    FROM accepted_cards SEMI JOIN accepted_users USING (user_id)
    WHERE length(card_number) >= 13
), spokes AS (
    SELECT user_id, min(user_id) OVER (PARTITION BY trait) AS hub
    FROM traits
    WHERE list_count(trait) = len(trait) AND NOT list_contains(trait, '')
), links AS (
    SELECT user_id AS a, hub AS b FROM spokes UNION SELECT hub, user_id FROM spokes
), reached (user_id, origin) AS (
    SELECT user_id, user_id FROM accepted_users ANTI JOIN links ON a = user_id AND b < a
    UNION
    SELECT b, origin FROM reached JOIN links ON a = user_id AND b > origin
)
SELECT user_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY user_id
