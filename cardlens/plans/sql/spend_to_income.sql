WITH months AS (
    SELECT client_id AS id, date_trunc('month', ts)::DATE AS month, sum(amount)::DECIMAL(28,2) AS amount
    FROM tx WHERE year(ts) = 2019 AND amount IS NOT NULL
    GROUP BY ALL
)
SELECT id, yearly_income, coalesce(sum(amount), 0)::DECIMAL(28,2) AS net_amount,
       CASE WHEN yearly_income > 0 THEN net_amount::DOUBLE / yearly_income::DOUBLE END AS spend_ratio,
       first(month ORDER BY amount DESC, month) AS peak_month, max(amount) AS peak_amount
FROM users LEFT JOIN months USING (id)
GROUP BY id, yearly_income
