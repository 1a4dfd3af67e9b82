WITH batches AS (
    SELECT ingest_date, count(*) AS total, count(*) FILTER (NOT accepted) AS bad
    FROM cleaned_transactions
    GROUP BY ALL
), causes AS (
    SELECT ingest_date, code
    FROM (SELECT ingest_date, unnest(dq_errors) AS code FROM cleaned_transactions)
    GROUP BY ingest_date, code
    QUALIFY row_number() OVER (PARTITION BY ingest_date ORDER BY count(*) DESC, code) = 1
)
SELECT ingest_date, total, bad, bad / total AS reject_rate, code AS top_code, 20 * bad <= total AS published,
       if(20 * bad <= total, total - bad, 0) AS published_rows
FROM batches LEFT JOIN causes USING (ingest_date)
