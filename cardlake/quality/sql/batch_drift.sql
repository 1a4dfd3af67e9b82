WITH shares AS (
    SELECT ingest_date, column_name, value,
           count(*) / sum(count(*)) OVER (PARTITION BY ingest_date, column_name) AS share
    FROM (SELECT ingest_date, use_chip, mcc, merchant_state, hour::VARCHAR AS hour, is_fraud::VARCHAR AS is_fraud
          FROM accepted_transactions)
         UNPIVOT (value FOR column_name IN (use_chip, mcc, merchant_state, hour, is_fraud))
    GROUP BY ingest_date, column_name, value
), batches AS (
    SELECT ingest_date, lag(ingest_date) OVER (ORDER BY ingest_date) AS previous_date FROM shares GROUP BY ingest_date
), compared AS (
    SELECT b.ingest_date, column_name, previous_date, value,
           sum(share) FILTER (s.ingest_date = b.ingest_date) AS now,
           sum(share) FILTER (s.ingest_date = previous_date) AS before
    FROM batches b JOIN shares s ON s.ingest_date IN (b.ingest_date, previous_date)
    WHERE previous_date IS NOT NULL
    GROUP BY ALL
)
SELECT ingest_date, column_name, previous_date, sum(abs(coalesce(now, 0) - coalesce(before, 0))) / 2 AS distance,
       count(*) FILTER (before IS NULL) AS new_values
FROM compared
GROUP BY ALL
