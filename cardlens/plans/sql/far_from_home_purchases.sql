SELECT transaction_id, client_id, merchant_id, amount,
       2 * 6371.0088 * asin(least(1, sqrt(
           pow(sin(radians(b.latitude - a.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
       ))) AS distance_km
FROM tx JOIN merchant_places a USING (merchant_id) JOIN located b ON b.id = client_id
WHERE amount > 0 AND distance_km > 500
