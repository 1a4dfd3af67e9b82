SELECT src_row, t.user_id, t.card_id, transaction_datetime, amount,
       CASE WHEN c.user_id IS NULL THEN 'none' WHEN c.ingest_date IS NULL THEN 'snapshot' ELSE 'update' END
           AS limit_source,
       c.ingest_date AS limit_date, credit_limit_amount, amount > credit_limit_amount AS over_limit
FROM accepted_transactions t
ASOF LEFT JOIN (SELECT *, coalesce(ingest_date, DATE '0001-01-01') AS since FROM accepted_card_records) c
    ON c.user_id = t.user_id AND c.card_id = t.card_id AND transaction_datetime::DATE >= c.since
