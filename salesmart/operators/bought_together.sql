-- The k products most often in one approved basket with each product; payments and products count once per basket.
WITH items AS (
  SELECT DISTINCT transaction_id, p.product_id
  FROM (SELECT transaction_id, trim(unnest(product_ids), ' ') AS item FROM transactions_clean WHERE declined = 0) i
  JOIN products_clean p ON regexp_full_match(i.item, '[+-]?[0-9]+') AND try_cast(i.item AS BIGINT) = p.product_id
),
pairs AS (
  SELECT a.product_id, b.product_id AS companion_id, count(*) AS baskets
  FROM items a JOIN items b USING (transaction_id)
  WHERE a.product_id <> b.product_id
  GROUP BY ALL
)
SELECT r.product_id, p.name AS product_name, r.companion_id, c.name AS companion_name, r.position, r.baskets
FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY product_id ORDER BY baskets DESC, companion_id) AS INTEGER) AS position
  FROM pairs
) r
JOIN products_clean p ON p.product_id = r.product_id
JOIN products_clean c ON c.product_id = r.companion_id
WHERE r.position <= {k}
