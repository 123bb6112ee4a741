-- Dates of the current rows of updated ids and of their winning (latest loaded) versions.
WITH winners AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC) AS rn
    FROM transaction_updates
  ) WHERE rn = 1
)
SELECT DISTINCT sale_date FROM (
  SELECT CAST(t."timestamp" AS DATE) AS sale_date
  FROM transactions_clean t
  WHERE t.transaction_id IN (SELECT transaction_id FROM winners)
  UNION ALL
  SELECT CAST("timestamp" AS DATE) FROM winners
)
