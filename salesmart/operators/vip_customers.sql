-- Buyers whose exact approved spending exceeds the threshold; the mean is rounded with integer arithmetic.
WITH spend AS (
  SELECT user_id,
         count(transaction_id) AS purchase_count,
         CAST(sum(CAST(amount AS DECIMAL(18, 6))) AS DECIMAL(28, 6)) AS total,
         count(amount) AS amounts,
         max(CAST(amount AS DECIMAL(18, 6))) AS largest
  FROM transactions_clean
  WHERE declined = 0
  GROUP BY user_id
  HAVING sum(CAST(amount AS DECIMAL(18, 6))) > {min_spend}
)
SELECT s.user_id,
       u.name || ' ' || u.surname AS full_name,
       u.email,
       s.purchase_count,
       CAST((CASE WHEN s.total < 0 THEN -1 ELSE 1 END)
            * ((200 * abs(CAST(s.total * 1000000 AS HUGEINT)) + CAST(s.amounts AS HUGEINT) * 1000000)
               // (2 * CAST(s.amounts AS HUGEINT) * 1000000)) AS DOUBLE) / 100 AS avg_purchase,
       CAST(round(s.largest, 2) AS DOUBLE) AS max_purchase,
       CAST(round(s.total, 2) AS DOUBLE) AS total_spent
FROM spend s
JOIN users_combined u ON s.user_id = u.user_id
ORDER BY total_spent DESC, s.user_id
