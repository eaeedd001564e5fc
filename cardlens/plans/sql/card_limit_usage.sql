SELECT *,
       CASE WHEN credit_limit > 0 THEN net_amount::DOUBLE / credit_limit::DOUBLE END AS usage,
       CASE WHEN credit_limit > 0 THEN net_amount > credit_limit END AS over_limit
FROM (
    SELECT card_id, date_trunc('month', ts)::DATE AS month, coalesce(sum(amount), 0)::DECIMAL(28,2) AS net_amount,
           credit_limit
    FROM tx JOIN cards USING (card_id)
    WHERE ts IS NOT NULL
    GROUP BY ALL
)
