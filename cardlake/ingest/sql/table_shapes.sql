WITH shapes (table_name, row_count, column_names) AS (
    SELECT 'raw_transactions', (SELECT count(*) FROM raw_transactions), list(column_name)
    FROM (DESCRIBE raw_transactions)
    UNION ALL SELECT 'raw_cards', (SELECT count(*) FROM raw_cards), list(column_name) FROM (DESCRIBE raw_cards)
    UNION ALL SELECT 'raw_users', (SELECT count(*) FROM raw_users), list(column_name) FROM (DESCRIBE raw_users)
)
SELECT table_name, row_count, len(column_names)::INT AS column_count, column_names FROM shapes
