WITH cells AS (
    SELECT column_name, trim(value, ' ') AS text
    FROM raw_transactions UNPIVOT (value FOR column_name IN (txn_time, amount))
    UNION ALL
    SELECT column_name, trim(value, ' ')
    FROM raw_cards UNPIVOT (value FOR column_name IN (expires, acct_open_date, credit_limit))
)
SELECT column_name, regexp_replace(regexp_replace(text, '[A-Za-z]+', 'A', 'g'), '[0-9]+', '9', 'g') AS pattern,
       count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share, min(text) AS example
FROM cells
GROUP BY column_name, pattern
