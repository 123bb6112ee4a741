-- Rows and values per column of the four published tables; re-dating leaves no timestamp empty.
WITH lines AS (
  SELECT t.transaction_id, t."timestamp", t.amount AS total_ticket, p.product_id, p.name AS product_name,
         p.price AS product_price, p.price AS product_price_tax_inc
  FROM (
    SELECT transaction_id, "timestamp", amount, trim(unnest(product_ids), ' ') AS item
    FROM transactions_clean
    WHERE declined = 0
  ) t
  JOIN products_clean p ON regexp_full_match(t.item, '[+-]?[0-9]+') AND try_cast(t.item AS BIGINT) = p.product_id
),
daily AS (
  SELECT CAST("timestamp" AS DATE) AS sale_date, sum(amount) AS total_sales
  FROM transactions_clean WHERE declined = 0 GROUP BY ALL
),
tables AS (
  SELECT 'transactions_recent' AS t, (SELECT count(*) FROM transactions_clean) AS n,
    (SELECT [count(transaction_id), count(card_id), count(business_id), count(amount), count(declined),
             count(product_ids), count(user_id), count(lat), count(longitude), count(*)] FROM transactions_clean) AS filled,
    ['transaction_id', 'card_id', 'business_id', 'amount', 'declined', 'product_ids', 'user_id', 'lat', 'longitude',
     'timestamp'] AS names
  UNION ALL
  SELECT 'fact_transactions_optimized', (SELECT count(*) FROM transactions_clean),
    (SELECT [count(transaction_id), count(business_id), count(card_id), count(user_id), count(product_ids),
             count(amount), count("timestamp"), count(declined), count(lat), count(longitude)] FROM transactions_clean),
    ['transaction_id', 'business_id', 'card_id', 'user_id', 'product_ids', 'amount', 'timestamp', 'declined', 'lat',
     'longitude']
  UNION ALL
  SELECT 'mv_daily_sales', (SELECT count(*) FROM daily),
    (SELECT [count(sale_date), count(total_sales)] FROM daily), ['sale_date', 'total_sales']
  UNION ALL
  SELECT 'dim_transactions_flat', (SELECT count(*) FROM lines),
    (SELECT [count(transaction_id), count("timestamp"), count(total_ticket), count(product_id), count(product_name),
             count(product_price), count(product_price_tax_inc)] FROM lines),
    ['transaction_id', 'timestamp', 'total_ticket', 'product_id', 'product_name', 'product_price',
     'product_price_tax_inc']
)
SELECT t AS table_name, names[i] AS column_name, CAST(i AS INTEGER) AS position, n AS row_count, filled[i] AS filled_count
FROM (SELECT *, unnest(range(1, len(names) + 1)) AS i FROM tables)
