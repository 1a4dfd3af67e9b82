SELECT user_id, num_credit_cards AS declared_cards, count(*) FILTER (accepted) AS accepted_cards,
       count(*) FILTER (NOT accepted) AS quarantined_cards, count(accepted) = num_credit_cards AS explained
FROM accepted_users LEFT JOIN surviving_cards USING (user_id)
GROUP BY user_id, num_credit_cards
HAVING count(*) FILTER (accepted) <> num_credit_cards
