-- Exact approved sales per calendar day of the fact table (all rows, repeats counted).
SELECT CAST("timestamp" AS DATE) AS sale_date,
       CAST(sum(CAST(amount AS DECIMAL(18, 6))) AS DOUBLE) AS total_sales
FROM transactions_clean
WHERE declined = 0
GROUP BY 1
