-- Neighbours in each card's order of payments that no airliner can connect.
WITH located AS (
  SELECT DISTINCT card_id, "timestamp", transaction_id, lat, longitude
  FROM transactions_clean
  WHERE card_id IS NOT NULL AND "timestamp" <> TIMESTAMP '1970-01-01 00:00:00'
    AND lat IS NOT NULL AND longitude IS NOT NULL AND NOT (lat = 0 AND longitude = 0)
),
pairs AS (
  SELECT *, lag(transaction_id) OVER w AS previous_transaction_id, lag("timestamp") OVER w AS before,
         lag(lat) OVER w AS lat0, lag(longitude) OVER w AS lon0
  FROM located
  WINDOW w AS (PARTITION BY card_id ORDER BY "timestamp", transaction_id)
),
measured AS (
  SELECT card_id, previous_transaction_id, transaction_id,
         2 * 6371 * asin(sqrt(least(1, pow(sin(radians(lat - lat0) / 2), 2)
           + cos(radians(lat0)) * cos(radians(lat)) * pow(sin(radians(longitude - lon0) / 2), 2)))) AS distance_km,
         date_diff('microsecond', before, "timestamp") / 3.6e9 AS hours_between
  FROM pairs
  WHERE previous_transaction_id IS NOT NULL
)
SELECT * FROM measured WHERE distance_km > {max_speed} * hours_between
