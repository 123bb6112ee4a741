-- Runs of a card's payment attempts with at most 30 minutes from one to the next.
WITH payments AS (
  SELECT DISTINCT transaction_id, card_id, "timestamp", declined
  FROM transactions_clean
  WHERE card_id IS NOT NULL AND "timestamp" <> TIMESTAMP '1970-01-01 00:00:00'
), marked AS (
  SELECT *, CASE WHEN "timestamp" - lag("timestamp") OVER card <= INTERVAL 30 MINUTES THEN 0 ELSE 1 END AS starts
  FROM payments
  WINDOW card AS (PARTITION BY card_id ORDER BY "timestamp", transaction_id)
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY card_id ORDER BY "timestamp", transaction_id) AS session
  FROM marked
)
SELECT card_id,
       min("timestamp") AS session_start,
       max("timestamp") AS session_end,
       count(*) AS payments,
       count(*) FILTER (declined = 1) AS declines
FROM numbered GROUP BY card_id, session
