WITH distinct_rows AS (
    SELECT DISTINCT src_row, ingest_date, if(accepted, 'accepted', 'rejected') AS outcome, raw_amount AS amount,
           raw_txn_time AS txn_time
    FROM cleaned_transactions
)
SELECT *, count(*) OVER (PARTITION BY ingest_date, outcome) AS stratum_rows,
       stratum_rows / least(stratum_rows, 20) AS weight
FROM distinct_rows
QUALIFY row_number() OVER (PARTITION BY ingest_date, outcome ORDER BY sha256(src_row::VARCHAR)) <= 20
