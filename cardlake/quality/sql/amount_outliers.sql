WITH purchases AS (
    SELECT src_row, mcc, amount FROM accepted_transactions WHERE amount > 0
), quartiles AS (
    SELECT mcc, list(amount ORDER BY amount)[(count(*) + 3) // 4] AS q1,
           list(amount ORDER BY amount)[(3 * count(*) + 3) // 4] AS q3
    FROM purchases
    GROUP BY mcc
)
SELECT src_row, mcc, amount, q1, q3, (q3 + 3 * (q3::DECIMAL(30, 2) - q1))::DECIMAL(20, 2) AS upper_fence
FROM purchases JOIN quartiles USING (mcc)
WHERE amount > upper_fence
