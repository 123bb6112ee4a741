-- Row counts of the four mart tables built from the re-dated transactions.
WITH redated AS (
  SELECT declined, product_ids,
         TIMESTAMP '{now}' - to_hours(24 * CAST(
           (('0x' || substr(md5('{seed}:' || coalesce(CAST(transaction_id AS VARCHAR), '')), 1, 8))::BIGINT
            * {max_days_plus_1}) >> 32 AS BIGINT)) AS "timestamp"
  FROM transactions_clean
), items AS (
  SELECT unnest(product_ids) AS item FROM transactions_clean WHERE declined = 0
)
SELECT 'transactions_recent' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM transactions_clean
UNION ALL
SELECT 'fact_transactions_optimized', CAST(count(*) AS BIGINT) FROM transactions_clean
UNION ALL
SELECT 'mv_daily_sales', CAST(count(DISTINCT CAST("timestamp" AS DATE)) AS BIGINT) FROM redated WHERE declined = 0
UNION ALL
SELECT 'dim_transactions_flat', CAST(count(*) AS BIGINT) FROM items i
JOIN products_clean p
  ON p.product_id = CASE WHEN regexp_full_match(trim(i.item, ' '), '[+-]?[0-9]+')
                         THEN TRY_CAST(trim(i.item, ' ') AS BIGINT) END
