-- Every streamed transaction row lands once in the fact table, in its column order.
SELECT transaction_id, business_id, card_id, user_id, product_ids, amount, "timestamp", declined, lat, longitude
FROM transactions_clean
