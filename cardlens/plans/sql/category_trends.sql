WITH dated AS (
    SELECT mcc, date_trunc('month', ts)::DATE AS month, amount FROM listed_tx WHERE ts IS NOT NULL
), grid AS (
    SELECT *, unnest((SELECT generate_series(min(month), max(month), INTERVAL 1 MONTH) FROM dated))::DATE AS month
    FROM mcc_codes
), totals AS (
    SELECT mcc, month, description, coalesce(sum(amount), 0)::DECIMAL(28,2) AS net_amount
    FROM grid LEFT JOIN dated USING (mcc, month)
    GROUP BY ALL
)
SELECT *,
       net_amount::DOUBLE / nullif(sum(net_amount) OVER (PARTITION BY month), 0)::DOUBLE AS share,
       (net_amount - lag(net_amount) OVER w)::DOUBLE / nullif(abs(lag(net_amount) OVER w), 0)::DOUBLE AS growth
FROM totals
WINDOW w AS (PARTITION BY mcc ORDER BY month)
