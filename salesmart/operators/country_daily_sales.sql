-- Approved sales per day and merchant country; unknown merchants count under a NULL country.
SELECT CAST(t."timestamp" AS DATE) AS sale_date,
       lower(trim(c.country)) AS country,
       CAST(round(sum(CAST(t.amount AS DECIMAL(18, 6))), 2) AS DOUBLE) AS total_sales
FROM transactions_clean t LEFT JOIN companies_clean c ON c.company_id = t.business_id
WHERE t.declined = 0
GROUP BY 1, 2
