SELECT month, mcc, count(*) AS n_tx, coalesce(sum(amount), 0)::DECIMAL(28,2) AS net_amount,
       count(*) FILTER (WHERE batch > month) AS n_restated, max(batch) AS last_batch
FROM (SELECT *, date_trunc('month', ts)::DATE AS month, date_trunc('month', posted_at)::DATE AS batch FROM tx)
GROUP BY ALL
