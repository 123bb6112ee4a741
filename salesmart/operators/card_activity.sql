-- Payments per card on or after as_of minus the look-back, copies of a payment counted once.
SELECT card_id,
       count(*) AS payments,
       count(*) FILTER (WHERE declined = 0) AS approvals,
       count(*) FILTER (WHERE declined = 1) AS declines,
       count(*) FILTER (WHERE declined = 1) / nullif(count(*) FILTER (WHERE declined IN (0, 1)), 0) AS decline_rate
FROM (
  SELECT DISTINCT transaction_id, card_id, declined
  FROM transactions_clean
  WHERE card_id IS NOT NULL AND CAST("timestamp" AS DATE) >= DATE '{as_of}' - {days}
)
GROUP BY card_id
