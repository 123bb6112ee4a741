-- Each sales day against the previous one; the percentage is rounded exactly with integer arithmetic.
WITH daily AS (
  SELECT CAST("timestamp" AS DATE) AS sale_date, CAST(sum(CAST(amount AS DECIMAL(18, 6))) AS DECIMAL(28, 6)) AS t
  FROM transactions_clean WHERE declined = 0 GROUP BY 1
), paired AS (
  SELECT sale_date, t, lag(t) OVER (ORDER BY sale_date ASC NULLS FIRST) AS p FROM daily
), scaled AS (
  SELECT sale_date, t, p,
         CAST((t - p) * 100 * 1000000 AS HUGEINT) AS n,
         CAST(p * 1000000 AS HUGEINT) AS d
  FROM paired
)
SELECT sale_date,
       CAST(round(t, 2) AS DOUBLE) AS sales,
       CAST(round(p, 2) AS DOUBLE) AS previous_sales,
       CASE WHEN d IS NULL OR d = 0 OR n IS NULL THEN NULL
            ELSE CAST((CASE WHEN (n < 0) <> (d < 0) THEN -1 ELSE 1 END)
                      * ((200 * abs(n) + abs(d)) // (2 * abs(d))) AS DOUBLE) / 100
       END AS change_pct
FROM scaled
ORDER BY sale_date NULLS FIRST
