SELECT CASE WHEN fico_score BETWEEN 300 AND 850 THEN fico_score // 50 * 50 END AS band_start, count(*) AS user_count,
       coalesce(sum(total_debt), 0)::DECIMAL(28, 2) AS total_debt,
       coalesce(sum(limits), 0)::DECIMAL(28, 2) AS total_credit_limit,
       list(debt_to_income ORDER BY debt_to_income NULLS LAST)[(count(debt_to_income) + 1) // 2]
           AS median_debt_to_income
FROM accepted_users
LEFT JOIN (SELECT user_id, sum(credit_limit_amount) AS limits FROM accepted_cards GROUP BY user_id) USING (user_id)
GROUP BY band_start
