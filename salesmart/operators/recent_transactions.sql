-- Rows whose calendar day is on or after as_of minus the look-back (inclusive, no upper bound).
SELECT *
FROM transactions_clean
WHERE CAST("timestamp" AS DATE) >= DATE '{as_of}' - {days}
