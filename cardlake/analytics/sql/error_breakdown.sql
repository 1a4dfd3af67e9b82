WITH listed AS (
    SELECT *, count(*) OVER (PARTITION BY use_chip) AS channel_rows,
           unnest(list_distinct([upper(trim(piece, ' ')) FOR piece IN string_split(errors, ',')])) AS error_name
    FROM accepted_transactions
)
SELECT error_name, use_chip, count(*) AS transaction_count, count(*) FILTER (is_fraud) AS fraud_count,
       count(DISTINCT (user_id, card_id)) AS card_count, count(*) / min(channel_rows) AS channel_share
FROM listed
WHERE error_name NOT IN ('', 'NONE')
GROUP BY error_name, use_chip
