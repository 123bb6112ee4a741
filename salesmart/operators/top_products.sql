-- The k product names with the most lines; ties by name, NULL first.
WITH items AS (
  SELECT transaction_id, unnest(product_ids) AS item
  FROM transactions_clean
  WHERE declined = 0
), lines AS (
  SELECT i.transaction_id, p.name AS product_name
  FROM items i
  JOIN products_clean p
    ON p.product_id = CASE WHEN regexp_full_match(trim(i.item, ' '), '[+-]?[0-9]+')
                           THEN TRY_CAST(trim(i.item, ' ') AS BIGINT) END
)
SELECT product_name, count(transaction_id) AS units_sold
FROM lines
GROUP BY product_name
ORDER BY units_sold DESC, product_name ASC NULLS FIRST
LIMIT {k}
