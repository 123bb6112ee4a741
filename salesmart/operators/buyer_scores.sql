-- Fifths of all buyers by last purchase, number of purchases and spending.
WITH buyers AS (
  SELECT user_id, CAST(max("timestamp") AS DATE) AS last_purchase, count(*) AS purchases,
         CAST(round(coalesce(sum(CAST(amount AS DECIMAL(24, 6))), 0), 2) AS DOUBLE) AS total_spent
  FROM (
    SELECT DISTINCT transaction_id, user_id, "timestamp", amount
    FROM transactions_clean
    WHERE declined = 0 AND user_id IS NOT NULL AND "timestamp" <> TIMESTAMP '1970-01-01 00:00:00'
  )
  GROUP BY user_id
)
SELECT user_id, last_purchase, purchases, total_spent,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY total_spent) - 1) // count(*) OVER () AS INTEGER) AS spend_score
FROM buyers
