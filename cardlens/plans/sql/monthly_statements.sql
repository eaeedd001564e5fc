WITH dated AS (
    SELECT *, date_trunc('month', ts)::DATE AS month FROM tx WHERE ts IS NOT NULL
), grid AS (
    SELECT client_id, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM dated GROUP BY client_id
)
SELECT client_id, month, count(transaction_id) AS n_tx,
       coalesce(sum(amount) FILTER (WHERE amount > 0), 0)::DECIMAL(28,2) AS purchases,
       coalesce(sum(amount) FILTER (WHERE amount < 0), 0)::DECIMAL(28,2) AS refunds,
       coalesce(sum(sum(amount)) OVER (PARTITION BY client_id ORDER BY month), 0)::DECIMAL(28,2) AS closing_total
FROM grid LEFT JOIN dated USING (client_id, month)
GROUP BY client_id, month
