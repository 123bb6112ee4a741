-- Each timestamp replaced by now minus k days, k = first 32 bits of md5('<seed>:<id>') scaled to 0..max_days.
SELECT transaction_id, card_id, business_id, amount, declined, product_ids, user_id, lat, longitude,
       TIMESTAMP '{now}' - to_hours(24 * CAST(
         (('0x' || substr(md5('{seed}:' || coalesce(CAST(transaction_id AS VARCHAR), '')), 1, 8))::BIGINT
          * {max_days_plus_1}) >> 32 AS BIGINT)) AS "timestamp"
FROM transactions_clean
