WITH cells AS (
    SELECT 'raw_transactions' AS table_name, column_name, value
    FROM raw_transactions UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        txn_time, amount, use_chip, merchant_city, merchant_state, errors_, is_fraud_))
    UNION ALL
    SELECT 'raw_cards', column_name, value
    FROM raw_cards UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        card_brand, card_type, card_number, expires, cvv, has_chip, cards_issued, credit_limit, acct_open_date,
        year_pin_last_changed, card_on_dark_web))
    UNION ALL
    SELECT 'raw_users', column_name, value
    FROM raw_users UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        person, retirement_age, gender, address, city, state, zipcode, latitude, longitude, per_capita_income_zipcode,
        yearly_income_person, total_debt))
), text_columns AS (
    SELECT table_name, column_name
    FROM (SELECT 'raw_transactions' AS table_name, * FROM (DESCRIBE raw_transactions)
          UNION ALL SELECT 'raw_cards', * FROM (DESCRIBE raw_cards)
          UNION ALL SELECT 'raw_users', * FROM (DESCRIBE raw_users))
    WHERE column_type = 'VARCHAR'
), counted AS (
    SELECT *, count(value) OVER (PARTITION BY table_name, column_name, value) AS equals FROM cells
)
SELECT table_name, column_name, count(equals) AS row_count, count(equals) - count(value) AS null_count,
       count(*) FILTER (trim(value, ' ') = '') AS blank_count,
       count(*) FILTER (trim(value, ' ') <> '' AND (value LIKE ' %' OR value LIKE '% ')) AS padded_count,
       count(DISTINCT value) AS distinct_count, max(length(value))::INT AS max_length,
       coalesce(max(equals), 0) AS top_count
FROM text_columns LEFT JOIN counted USING (table_name, column_name)
GROUP BY ALL
