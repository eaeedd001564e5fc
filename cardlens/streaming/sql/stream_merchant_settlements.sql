SELECT merchant_id, ts::DATE AS day,
       count(*) FILTER (posted_at < closes) AS n_tx,
       coalesce(sum(amount) FILTER (posted_at < closes), 0)::DECIMAL(28,2) AS net_amount,
       count(*) FILTER (posted_at >= closes) AS n_late,
       coalesce(sum(amount) FILTER (posted_at >= closes), 0)::DECIMAL(28,2) AS late_amount
FROM (SELECT *, ts::DATE + INTERVAL 72 HOURS AS closes FROM tx)
WHERE merchant_id IS NOT NULL AND closes <= (SELECT max(posted_at) FROM tx)
GROUP BY merchant_id, day
