-- Active buyers and spending per month of first purchase and month of payment.
WITH paid AS (
  SELECT DISTINCT transaction_id, user_id, CAST(date_trunc('month', "timestamp") AS DATE) AS month, amount
  FROM transactions_clean
  WHERE declined = 0 AND user_id IS NOT NULL AND "timestamp" <> TIMESTAMP '1970-01-01 00:00:00'
),
started AS (SELECT user_id, min(month) AS cohort_month FROM paid GROUP BY user_id)
SELECT cohort_month,
       CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_later,
       (SELECT count(*) FROM started s WHERE s.cohort_month = started.cohort_month) AS cohort_buyers,
       count(DISTINCT user_id) AS active_buyers,
       CAST(round(sum(CAST(amount AS DECIMAL(24, 6))), 2) AS DOUBLE) AS total_spent
FROM paid JOIN started USING (user_id)
GROUP BY cohort_month, month
