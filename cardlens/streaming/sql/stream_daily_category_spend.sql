SELECT ts::DATE AS day, mcc, description, count(*) AS n_tx, coalesce(sum(amount), 0)::DECIMAL(28,2) AS net_amount,
       count(*) FILTER (WHERE posted_at > ts + INTERVAL 24 HOUR) AS n_late
FROM tx LEFT JOIN mcc_codes USING (mcc)
WHERE ts IS NOT NULL
GROUP BY ALL
