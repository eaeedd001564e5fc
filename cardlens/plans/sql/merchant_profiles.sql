WITH traffic AS (
    SELECT merchant_id, count(DISTINCT client_id) AS n_clients, count(*) AS n_tx,
           coalesce(sum(amount), 0)::DECIMAL(28,2) AS net_amount
    FROM tx WHERE merchant_id IS NOT NULL
    GROUP BY merchant_id
), main_codes AS (
    SELECT merchant_id, first(mcc ORDER BY n DESC, mcc) AS main_mcc
    FROM (SELECT merchant_id, mcc, count(*) AS n FROM listed_tx GROUP BY ALL)
    GROUP BY merchant_id
)
SELECT * FROM traffic LEFT JOIN main_codes USING (merchant_id) LEFT JOIN merchant_places USING (merchant_id)
