-- Rows failing each data-quality check, over all transaction rows.
WITH tagged AS (
  SELECT row_number() OVER () AS rid, * FROM transactions_clean
), items AS (
  SELECT rid, unnest(product_ids) AS item FROM tagged
)
SELECT 'all_rows' AS check_name, CAST(count(*) AS BIGINT) AS row_count FROM transactions_clean
UNION ALL
SELECT 'repeated_rows', CAST((SELECT count(*) FROM transactions_clean)
                             - (SELECT count(*) FROM (SELECT DISTINCT * FROM transactions_clean)) AS BIGINT)
UNION ALL
SELECT 'null_timestamp', CAST(count(*) AS BIGINT) FROM transactions_clean WHERE "timestamp" IS NULL
UNION ALL
SELECT 'null_amount', CAST(count(*) AS BIGINT) FROM transactions_clean WHERE amount IS NULL
UNION ALL
SELECT 'flag_not_0_or_1', CAST(count(*) AS BIGINT) FROM transactions_clean
WHERE declined IS NULL OR declined NOT IN (0, 1)
UNION ALL
SELECT 'unknown_business', CAST(count(*) AS BIGINT) FROM transactions_clean t
WHERE t.business_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM companies_clean c WHERE c.company_id = t.business_id)
UNION ALL
SELECT 'unknown_user', CAST(count(*) AS BIGINT) FROM transactions_clean t
WHERE t.user_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM users_combined u WHERE u.user_id = t.user_id)
UNION ALL
SELECT 'no_basket', CAST(count(*) AS BIGINT) FROM transactions_clean
WHERE product_ids IS NULL OR len(product_ids) = 0
UNION ALL
SELECT 'unmatched_item', CAST(count(DISTINCT rid) AS BIGINT) FROM items i
WHERE NOT EXISTS (
  SELECT 1 FROM products_clean p
  WHERE p.product_id = CASE WHEN regexp_full_match(trim(i.item, ' '), '[+-]?[0-9]+')
                            THEN TRY_CAST(trim(i.item, ' ') AS BIGINT) END
)
