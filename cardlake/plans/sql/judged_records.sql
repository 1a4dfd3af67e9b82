-- The outcome of every record of the three entities that is left after deduplication.
SELECT 'transactions' AS entity, accepted, dq_errors FROM cleaned_transactions
UNION ALL SELECT 'cards', accepted, dq_errors FROM surviving_cards
UNION ALL SELECT 'users', accepted, dq_errors FROM surviving_users
