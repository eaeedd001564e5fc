WITH present AS (
    SELECT *, month = min(month) OVER (PARTITION BY card_id, mcc) AS is_first
    FROM (SELECT DISTINCT card_id, mcc, date_trunc('month', ts)::DATE AS month
          FROM listed_tx SEMI JOIN cards USING (card_id) WHERE ts IS NOT NULL)
), carried AS (
    SELECT card_id, mcc, (month + INTERVAL 1 MONTH)::DATE AS month, true AS was_present FROM present
    WHERE present.month < (SELECT max(month) FROM present)
)
SELECT mcc, month,
       count(*) FILTER (WHERE is_first) AS n_new,
       count(*) FILTER (WHERE is_first IS NOT NULL AND was_present) AS n_kept,
       count(*) FILTER (WHERE NOT is_first AND was_present IS NULL) AS n_returned,
       count(*) FILTER (WHERE is_first IS NULL) AS n_lost
FROM present FULL JOIN carried USING (card_id, mcc, month)
GROUP BY ALL
