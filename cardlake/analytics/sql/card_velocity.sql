SELECT src_row, user_id, card_id, transaction_datetime,
       count(*) OVER (card RANGE BETWEEN INTERVAL 60 MINUTES PRECEDING AND INTERVAL 1 MINUTE PRECEDING) AS count_1h,
       count(*) OVER (card RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 MINUTE PRECEDING) AS count_24h,
       coalesce(sum(amount) OVER (card RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 MINUTE PRECEDING), 0)
           ::DECIMAL(28, 2) AS amount_24h,
       date_diff('minute',
                 max(transaction_datetime)
                     OVER (card RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MINUTE PRECEDING),
                 transaction_datetime) AS minutes_since_previous
FROM (SELECT DISTINCT * FROM accepted_transactions)
WINDOW card AS (PARTITION BY user_id, card_id ORDER BY transaction_datetime)
