SELECT client_id,
       row_number() OVER (PARTITION BY client_id ORDER BY net_amount DESC, mcc NULLS LAST)::INT AS rank,
       mcc, net_amount
FROM (SELECT client_id, mcc, coalesce(sum(amount), 0)::DECIMAL(28,2) AS net_amount FROM tx GROUP BY ALL)
QUALIFY rank <= 3
