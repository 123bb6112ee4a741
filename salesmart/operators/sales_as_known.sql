-- Daily approved sales on every day on which something was loaded, merged into runs of equal figures.
WITH versions AS (
  SELECT DISTINCT transaction_id, "timestamp", amount, declined, DATE '0001-01-01' AS known FROM transactions_clean
  UNION ALL
  SELECT * EXCLUDE (loaded_at) FROM (
    SELECT transaction_id, "timestamp", amount, declined, CAST(loaded_at AS DATE) AS known, loaded_at
    FROM transaction_updates
    QUALIFY row_number() OVER (PARTITION BY transaction_id, CAST(loaded_at AS DATE) ORDER BY loaded_at DESC) = 1
  )
),
valid AS (
  SELECT *, coalesce(lead(known) OVER (PARTITION BY transaction_id ORDER BY known), DATE '9999-01-01') AS until
  FROM versions
),
approved AS (
  SELECT CAST("timestamp" AS DATE) AS sale_date, CAST(amount AS DECIMAL(24, 6)) AS amount, known, until
  FROM valid WHERE declined = 0
),
moments AS (
  SELECT DISTINCT sale_date, known AS day FROM approved
  UNION
  SELECT DISTINCT sale_date, until FROM approved WHERE until < DATE '9999-01-01'
),
figures AS (
  SELECT m.sale_date, m.day, count(a.known) AS payments, CAST(round(sum(a.amount), 2) AS DOUBLE) AS total_sales
  FROM moments m
  LEFT JOIN approved a ON a.sale_date IS NOT DISTINCT FROM m.sale_date AND a.known <= m.day AND a.until > m.day
  GROUP BY m.sale_date, m.day
),
changed AS (
  SELECT * FROM figures
  WINDOW w AS (PARTITION BY sale_date ORDER BY day)
  QUALIFY row_number() OVER w = 1
    OR payments <> lag(payments) OVER w
    OR total_sales IS DISTINCT FROM lag(total_sales) OVER w
),
runs AS (SELECT *, lead(day) OVER (PARTITION BY sale_date ORDER BY day) AS next_day FROM changed)
SELECT sale_date, nullif(day, DATE '0001-01-01') AS known_from, CAST(next_day - 1 AS DATE) AS known_to,
       payments, total_sales
FROM runs
WHERE payments > 0
