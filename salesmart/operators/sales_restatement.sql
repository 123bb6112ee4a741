-- Daily approved sales of the payments as first delivered and in their newest versions, where they differ.
WITH originals AS (SELECT DISTINCT transaction_id, "timestamp", amount, declined FROM transactions_clean),
latest AS (
  SELECT transaction_id, "timestamp", amount, declined
  FROM transaction_updates
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC) = 1
),
merged AS (
  SELECT * FROM latest
  UNION ALL
  SELECT * FROM originals WHERE transaction_id NOT IN (SELECT transaction_id FROM latest)
),
sides AS (
  SELECT CAST("timestamp" AS DATE) AS sale_date, 1 AS n0, 0 AS n1, CAST(amount AS DECIMAL(24, 6)) AS s0, NULL AS s1
  FROM originals WHERE declined = 0
  UNION ALL
  SELECT CAST("timestamp" AS DATE), 0, 1, NULL, CAST(amount AS DECIMAL(24, 6))
  FROM merged WHERE declined = 0
),
totals AS (
  SELECT sale_date, CAST(sum(n0) AS BIGINT) AS payments_before, CAST(sum(n1) AS BIGINT) AS payments_after,
         coalesce(sum(s0), 0) AS before, coalesce(sum(s1), 0) AS after
  FROM sides
  GROUP BY sale_date
)
SELECT sale_date, payments_before, payments_after,
       CAST(round(before, 2) AS DOUBLE) AS sales_before,
       CAST(round(after, 2) AS DOUBLE) AS sales_after,
       CAST(round(after - before, 2) AS DOUBLE) AS sales_change
FROM totals
WHERE payments_before <> payments_after OR before <> after
