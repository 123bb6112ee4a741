-- Daily sales with a running total restarting each calendar year.
WITH daily AS (
  SELECT CAST("timestamp" AS DATE) AS sale_date, sum(CAST(amount AS DECIMAL(18, 6))) AS t
  FROM transactions_clean WHERE declined = 0 GROUP BY 1
)
SELECT sale_date,
       CAST(round(t, 2) AS DOUBLE) AS sales,
       CAST(round(sum(t) OVER (PARTITION BY year(sale_date) ORDER BY sale_date ASC NULLS FIRST
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2) AS DOUBLE) AS ytd_sales
FROM daily
ORDER BY sale_date NULLS FIRST
