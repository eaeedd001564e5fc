WITH uses AS (
    SELECT cards.client_id, card_id, ts,
           coalesce(ts > lag(ts) OVER (PARTITION BY card_id ORDER BY ts) + INTERVAL 30 DAYS, true) AS opens
    FROM tx JOIN cards USING (card_id)
    WHERE ts IS NOT NULL AND cards.client_id IS NOT NULL
), spells AS (
    SELECT client_id, card_id, min(ts) AS first_use,
           CASE WHEN max(ts) + INTERVAL 30 DAYS < (SELECT max(ts) FROM tx) THEN max(ts) END AS last_use
    FROM (SELECT *, count_if(opens) OVER (PARTITION BY card_id ORDER BY ts) AS spell FROM uses)
    GROUP BY client_id, card_id, spell
)
SELECT a.client_id, a.card_id AS card_a, b.card_id AS card_b,
       greatest(a.first_use, b.first_use) AS overlap_start, least(a.last_use, b.last_use) AS overlap_end
FROM spells a JOIN spells b ON a.client_id = b.client_id AND a.card_id < b.card_id
WHERE overlap_end IS NULL OR overlap_start <= overlap_end
