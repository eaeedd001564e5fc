WITH first_frauds AS (
    SELECT card_id, min(ts) AS defrauded_at FROM tx JOIN fraud_reviews USING (transaction_id) WHERE is_fraud GROUP BY ALL
), visits AS (
    SELECT merchant_id, bool_or(ts < defrauded_at AND ts >= defrauded_at - INTERVAL 60 DAY) AS exposed,
           least(count(*), 1 + (epoch_us(max(ts)) - epoch_us(min(ts))) / (60 * 86400e6)) AS spans
    FROM tx LEFT JOIN first_frauds USING (card_id)
    WHERE merchant_id IS NOT NULL AND card_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY merchant_id, card_id
), counts AS (
    SELECT merchant_id, count(*) AS n_cards, count(*) FILTER (exposed) AS n_defrauded,
           sum(spans) * (SELECT count(*) FILTER (exposed) / sum(spans) FROM visits) AS expected
    FROM visits GROUP BY merchant_id
), excesses AS (
    SELECT *, n_defrauded / expected AS lift, n_defrauded * ln(greatest(lift, 1)) - n_defrauded + expected AS surprise
    FROM counts WHERE n_defrauded >= 3 AND n_defrauded > expected
)
SELECT * EXCLUDE (surprise), exp(-surprise) AS p_value, p_value * (SELECT count(*) FROM counts) AS by_chance,
       row_number() OVER (ORDER BY round(surprise, 6) DESC, merchant_id) AS rank
FROM excesses
WHERE p_value <= 0.05
