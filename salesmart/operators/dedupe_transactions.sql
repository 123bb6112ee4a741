-- Distinct transaction rows.
SELECT DISTINCT * FROM transactions_clean
