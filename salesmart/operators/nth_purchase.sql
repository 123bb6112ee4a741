-- Each buyer's nth approved purchase (by time, NULL first, then id) and the exact mean of the first n.
WITH numbered AS (
  SELECT user_id, transaction_id, "timestamp", amount,
         row_number() OVER (PARTITION BY user_id ORDER BY "timestamp" ASC NULLS FIRST, transaction_id ASC) AS rn
  FROM transactions_clean
  WHERE declined = 0 AND user_id IS NOT NULL
), first_n AS (
  SELECT * FROM numbered WHERE rn <= {n}
), nth AS (
  SELECT user_id, "timestamp" AS purchased_at, amount AS nth_amount FROM first_n WHERE rn = {n}
), mean AS (
  SELECT user_id, CAST(sum(CAST(amount AS DECIMAL(18, 6))) AS DECIMAL(28, 6)) AS total, count(amount) AS amounts
  FROM first_n GROUP BY user_id
)
SELECT nth.user_id,
       u.name || ' ' || u.surname AS full_name,
       u.email,
       nth.purchased_at,
       nth.nth_amount,
       CASE WHEN mean.amounts > 0 THEN
         CAST((CASE WHEN mean.total < 0 THEN -1 ELSE 1 END)
              * ((200 * abs(CAST(mean.total * 1000000 AS HUGEINT)) + CAST(mean.amounts AS HUGEINT) * 1000000)
                 // (2 * CAST(mean.amounts AS HUGEINT) * 1000000)) AS DOUBLE) / 100
       END AS avg_first_n
FROM nth
JOIN mean ON nth.user_id = mean.user_id
JOIN users_combined u ON nth.user_id = u.user_id
ORDER BY nth.purchased_at NULLS FIRST, nth.user_id
