-- Gross price of every product: price times (1 + rate), rounded half away from zero to cents.
SELECT product_id, name, price,
       CAST(round(CAST(price AS DECIMAL(18, 6)) * (1 + CAST({rate} AS DECIMAL(9, 6))), 2) AS DOUBLE) AS price_with_tax
FROM products_clean
