-- Basket elements (any row, declined or not) that name no product, with their 1-based position.
WITH items AS (
  SELECT transaction_id,
         unnest(range(1, len(product_ids) + 1)) AS position,
         unnest(product_ids) AS item
  FROM transactions_clean
)
SELECT transaction_id, CAST(position AS INTEGER) AS position, item
FROM items i
WHERE NOT EXISTS (
  SELECT 1 FROM products_clean p
  WHERE p.product_id = CASE WHEN regexp_full_match(trim(i.item, ' '), '[+-]?[0-9]+')
                            THEN TRY_CAST(trim(i.item, ' ') AS BIGINT) END
)
