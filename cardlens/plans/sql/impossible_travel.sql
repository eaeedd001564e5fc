SELECT * FROM (
    SELECT transaction_id, card_id, lag(transaction_id) OVER own AS previous_id,
           date_diff('microsecond', lag(ts) OVER own, ts) AS gap_us,
           2 * 6371.0088 * asin(least(1, sqrt(
               pow(sin(radians(latitude - lag(latitude) OVER own) / 2), 2)
               + cos(radians(latitude)) * cos(radians(lag(latitude) OVER own))
                 * pow(sin(radians(longitude - lag(longitude) OVER own) / 2), 2)
           ))) AS distance_km
    FROM tx JOIN merchant_places USING (merchant_id)
    WHERE amount > 0 AND card_id IS NOT NULL AND ts IS NOT NULL
    WINDOW own AS (PARTITION BY card_id ORDER BY ts, transaction_id)
)
WHERE distance_km > 100 + 900 * (gap_us / 3600e6)
