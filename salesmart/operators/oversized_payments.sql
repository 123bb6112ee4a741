-- Approved payments above {factor} times the exact median of their merchant.
WITH payments AS (
  SELECT DISTINCT transaction_id, business_id, amount, CAST(amount AS DECIMAL(24, 6)) AS exact
  FROM transactions_clean
  WHERE declined = 0 AND business_id IS NOT NULL AND amount IS NOT NULL
),
placed AS (
  SELECT business_id, exact, row_number() OVER (PARTITION BY business_id ORDER BY exact) AS place,
         count(*) OVER (PARTITION BY business_id) AS n
  FROM payments
),
medians AS (
  SELECT business_id, sum(exact) AS total, count(*) AS parts
  FROM placed
  WHERE place IN ((n + 1) // 2, (n + 2) // 2)
  GROUP BY business_id
)
SELECT transaction_id, business_id, amount, CAST(total AS DOUBLE) / parts AS merchant_median
FROM payments JOIN medians USING (business_id)
WHERE total > 0 AND exact * parts > {factor} * total
