SELECT transaction_id, card_id, ts, count(*) OVER past_hour AS n_1h, count(*) OVER past_day AS n_24h,
       coalesce(sum(amount) OVER past_day, 0)::DECIMAL(28,2) AS amount_24h
FROM tx
WHERE card_id IS NOT NULL AND ts IS NOT NULL
WINDOW past_hour AS (PARTITION BY card_id ORDER BY epoch_us(ts) RANGE 3599999999 PRECEDING),
       past_day AS (PARTITION BY card_id ORDER BY epoch_us(ts) RANGE 86399999999 PRECEDING)
