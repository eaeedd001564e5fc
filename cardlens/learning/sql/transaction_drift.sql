WITH ranked AS (
    SELECT amount, row_number() OVER (ORDER BY amount) AS place, count(*) OVER () AS n
    FROM tx WHERE posted_at < '2019-11-01' AND amount IS NOT NULL
), cuts AS (
    SELECT amount AS cut FROM ranked, range(1, 10) tenths(k) WHERE place = (k * n + 9) // 10
), binned AS (
    SELECT date_trunc('month', posted_at)::DATE AS month, unnest(['mcc', 'hour', 'amount']) AS feature,
           unnest([mcc, hour(ts)::VARCHAR, decile::VARCHAR]) AS bin
    FROM (SELECT *, if(amount IS NULL, NULL, (SELECT count(*) FROM cuts WHERE cut < amount)) AS decile FROM tx)
), shares AS (
    SELECT months.month, feature, count(*) FILTER (binned.month = months.month) AS n,
           count(*) FILTER (binned.month < '2019-11-01') AS usual,
           (n + 0.5::DOUBLE) / sum(n + 0.5::DOUBLE) OVER own AS p,
           (usual + 0.5::DOUBLE) / sum(usual + 0.5::DOUBLE) OVER own AS q
    FROM binned, (SELECT DISTINCT month FROM binned) months
    GROUP BY months.month, feature, bin
    WINDOW own AS (PARTITION BY months.month, feature)
)
SELECT month, feature, sum(n)::BIGINT AS n_tx, sum((p - q) * ln(p / q)) AS psi
FROM shares
GROUP BY month, feature
HAVING sum(usual) > 0
