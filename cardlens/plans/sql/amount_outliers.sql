WITH purchases AS (
    SELECT * FROM listed_tx WHERE amount > 0
), quartiles AS (
    SELECT mcc, amounts[ceil(len(amounts) / 4)::BIGINT]::DECIMAL(28,2) AS q1,
           amounts[ceil(3 * len(amounts) / 4)::BIGINT]::DECIMAL(28,2) AS q3
    FROM (SELECT mcc, list(amount ORDER BY amount) AS amounts FROM purchases GROUP BY mcc)
)
SELECT transaction_id, mcc, amount, (q3 + 3 * (q3 - q1))::DECIMAL(28,2) AS fence
FROM purchases JOIN quartiles USING (mcc)
WHERE amount > fence
