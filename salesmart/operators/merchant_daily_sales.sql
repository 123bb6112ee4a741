-- Approved sales per calendar day and merchant (unknown merchants kept), rounded to cents.
WITH per_merchant AS (
  SELECT CAST("timestamp" AS DATE) AS sale_date, business_id,
         count(transaction_id) AS payments,
         sum(CAST(amount AS DECIMAL(18, 6))) AS total
  FROM transactions_clean
  WHERE declined = 0
  GROUP BY 1, 2
)
SELECT m.sale_date, m.business_id, c.company_name, c.country, m.payments,
       CAST(round(m.total, 2) AS DOUBLE) AS total_sales
FROM per_merchant m
LEFT JOIN companies_clean c ON m.business_id = c.company_id
