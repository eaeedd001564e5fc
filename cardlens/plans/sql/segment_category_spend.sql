SELECT *,
       (purchases::DOUBLE / sum(purchases) OVER (PARTITION BY age_band, gender)::DOUBLE)
           / (sum(purchases) OVER (PARTITION BY mcc)::DOUBLE / sum(purchases) OVER ()::DOUBLE) AS lift
FROM (
    SELECT try_cast(floor(current_age / 10) * 10 AS INT) AS age_band, nullif(lower(trim(gender, ' ')), '') AS gender,
           mcc, count(DISTINCT id) AS n_clients, sum(amount)::DECIMAL(28,2) AS purchases
    FROM listed_tx JOIN users ON id = client_id
    WHERE amount > 0
    GROUP BY 1, 2, 3
)
