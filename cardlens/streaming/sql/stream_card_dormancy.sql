WITH uses AS (
    SELECT card_id, transaction_id, posted_at + INTERVAL 60 DAYS AS deadline,
           lead(posted_at) OVER in_order AS next_posted_at, lead(transaction_id) OVER in_order AS next_id
    FROM tx WHERE card_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY card_id ORDER BY posted_at, transaction_id)
)
SELECT card_id, deadline AS event_at, 'dormant' AS event, transaction_id
FROM uses WHERE deadline < coalesce(next_posted_at, (SELECT max(posted_at) FROM tx))
UNION ALL
SELECT card_id, next_posted_at, 'reactivated', next_id FROM uses WHERE deadline < next_posted_at
