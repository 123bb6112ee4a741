-- Stored daily totals after merging pending updates and refreshing the touched days.
WITH winners AS (
  SELECT transaction_id, card_id, business_id, "timestamp", amount, declined, product_ids, user_id, lat, longitude
  FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC) AS rn
    FROM transaction_updates
  ) WHERE rn = 1
), base AS (
  SELECT DISTINCT * FROM transactions_clean
), merged AS (
  SELECT * FROM base WHERE transaction_id NOT IN (SELECT transaction_id FROM winners)
  UNION ALL
  SELECT * FROM winners
)
SELECT CAST("timestamp" AS DATE) AS sale_date,
       CAST(sum(CAST(amount AS DECIMAL(18, 6))) AS DOUBLE) AS total_sales
FROM merged
WHERE declined = 0
GROUP BY 1
