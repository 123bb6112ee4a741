-- One line per basket element of an approved payment that names a product (trimmed base-10 integer).
WITH items AS (
  SELECT transaction_id, "timestamp", amount, unnest(product_ids) AS item
  FROM transactions_clean
  WHERE declined = 0
)
SELECT i.transaction_id, i."timestamp",
       CAST(round(CAST(i.amount AS DECIMAL(18, 6)), 2) AS DOUBLE) AS total_ticket,
       p.product_id AS product_sku,
       p.name AS product_name,
       CAST(round(CAST(p.price AS DECIMAL(18, 6)), 2) AS DOUBLE) AS product_price
FROM items i
JOIN products_clean p
  ON p.product_id = CASE WHEN regexp_full_match(trim(i.item, ' '), '[+-]?[0-9]+')
                         THEN TRY_CAST(trim(i.item, ' ') AS BIGINT) END
