WITH checked AS (
    SELECT user_id, card_id, card_last4, length(card_number)::INT AS digit_count,
           list_sum(list_transform(string_split(reverse(card_number), ''),
                    lambda digit, place: if(place % 2 = 1, digit::INT, [0, 2, 4, 6, 8, 1, 3, 5, 7, 9][digit::INT + 1])))
               % 10 = 0 AS checksum_ok,
           count(DISTINCT user_id) OVER (PARTITION BY card_number) AS holder_count
    FROM accepted_cards
)
SELECT * FROM checked WHERE digit_count NOT BETWEEN 13 AND 19 OR NOT checksum_ok OR holder_count > 1
