-- Rows of each stored sales table after the pending updates are merged, and what changed in it.
WITH winners AS (
  SELECT * EXCLUDE (loaded_at, rn)
  FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC) AS rn
    FROM transaction_updates
  ) WHERE rn = 1
), base AS (
  SELECT DISTINCT * FROM transactions_clean
), payments AS (  -- side -1: before the merge; side 1: after it
  SELECT -1 AS side, * FROM base
  UNION ALL BY NAME
  SELECT 1 AS side, * FROM base WHERE transaction_id NOT IN (SELECT transaction_id FROM winners)
  UNION ALL BY NAME
  SELECT 1 AS side, * FROM winners
), totals AS (
  SELECT side, CAST("timestamp" AS DATE) AS sale_date, sum(CAST(amount AS DECIMAL(18, 6))) AS total_sales
  FROM payments WHERE declined = 0 GROUP BY ALL
), items AS (
  SELECT side, transaction_id, "timestamp", amount, unnest(product_ids) AS item FROM payments WHERE declined = 0
), lines AS (
  SELECT i.side, i.transaction_id, i."timestamp", round(CAST(i.amount AS DECIMAL(18, 6)), 2) AS ticket, p.product_id
  FROM items i
  JOIN products_clean p
    ON p.product_id = CASE WHEN regexp_full_match(trim(i.item, ' '), '[+-]?[0-9]+')
                           THEN TRY_CAST(trim(i.item, ' ') AS BIGINT) END
), net AS (
  SELECT 'fact_transactions_optimized' AS table_name, sum(side) AS n, count(*) FILTER (side = 1) AS present
  FROM payments
  GROUP BY transaction_id, card_id, business_id, "timestamp", amount, declined, product_ids, user_id, lat, longitude
  UNION ALL
  SELECT 'mv_daily_sales', sum(side), count(*) FILTER (side = 1) FROM totals GROUP BY sale_date, total_sales
  UNION ALL
  SELECT 'dim_transactions_flat', sum(side), count(*) FILTER (side = 1)
  FROM lines GROUP BY transaction_id, "timestamp", ticket, product_id
)
SELECT table_name,
       CAST(sum(present) AS BIGINT) AS row_count,
       CAST(sum(greatest(n, 0)) AS BIGINT) AS rows_added,
       CAST(sum(greatest(-n, 0)) AS BIGINT) AS rows_removed
FROM net GROUP BY table_name
