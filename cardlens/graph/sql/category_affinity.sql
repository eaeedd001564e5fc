WITH used AS (
    SELECT *, count(*) OVER (PARTITION BY mcc) AS n FROM (SELECT DISTINCT client_id, mcc FROM listed_tx)
)
SELECT a.mcc AS mcc_a, b.mcc AS mcc_b, count(*) AS n_both, count(*) / (a.n + b.n - count(*)) AS jaccard,
       count(*) * (SELECT count(DISTINCT client_id) FROM used) / (a.n * b.n) AS lift
FROM used a JOIN used b ON a.client_id = b.client_id AND a.mcc < b.mcc
GROUP BY a.mcc, b.mcc, a.n, b.n
