-- De-duplicated transactions with every updated id replaced by its latest loaded version.
WITH winners AS (
  SELECT transaction_id, card_id, business_id, "timestamp", amount, declined, product_ids, user_id, lat, longitude
  FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC) AS rn
    FROM transaction_updates
  ) WHERE rn = 1
), base AS (
  SELECT DISTINCT * FROM transactions_clean
)
SELECT * FROM base WHERE transaction_id NOT IN (SELECT transaction_id FROM winners)
UNION ALL
SELECT * FROM winners
