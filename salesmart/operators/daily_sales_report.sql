-- Daily approved totals rounded half away from zero to cents.
SELECT CAST("timestamp" AS DATE) AS sale_date,
       CAST(round(sum(CAST(amount AS DECIMAL(18, 6))), 2) AS DOUBLE) AS total_sales
FROM transactions_clean
WHERE declined = 0
GROUP BY 1
ORDER BY 1 NULLS FIRST
