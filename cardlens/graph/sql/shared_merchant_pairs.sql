WITH visits AS (
    SELECT *, count(*) OVER (PARTITION BY client_id) AS n
    FROM (SELECT DISTINCT client_id, merchant_id FROM transactions_data WHERE merchant_id IS NOT NULL)
)
SELECT a.client_id AS client_a, b.client_id AS client_b, count(*) AS n_shared, count(*) / (a.n + b.n - count(*)) AS jaccard
FROM visits a JOIN visits b ON a.merchant_id = b.merchant_id AND a.client_id < b.client_id
GROUP BY a.client_id, b.client_id, a.n, b.n
HAVING count(*) >= 5 AND 5 * count(*) >= a.n + b.n - count(*)
