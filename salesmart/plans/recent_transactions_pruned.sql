-- The look-back on the fact table, in the fact table's column order.
SELECT transaction_id, business_id, card_id, user_id, product_ids, amount, "timestamp", declined, lat, longitude
FROM transactions_clean
WHERE CAST("timestamp" AS DATE) >= DATE '{as_of}' - {days}
