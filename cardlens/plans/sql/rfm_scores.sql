SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM (
    SELECT client_id, (DATE '2020-02-01' - max(ts)::DATE)::INT AS recency_days, count(*) AS frequency,
           sum(amount)::DECIMAL(28,2) AS monetary
    FROM tx WHERE amount > 0 AND ts < TIMESTAMP '2020-02-01'
    GROUP BY client_id
)
