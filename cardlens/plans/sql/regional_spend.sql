WITH residents AS (
    SELECT id AS client_id, floor(latitude)::INT AS lat_cell, floor(longitude)::INT AS lon_cell, yearly_income FROM located
), people AS (
    SELECT lat_cell, lon_cell, count(*) AS n_users,
           list(yearly_income ORDER BY yearly_income NULLS LAST)[(count(yearly_income) + 1) // 2] AS median_income
    FROM residents GROUP BY ALL
), spending AS (
    SELECT lat_cell, lon_cell, sum(amount) AS amount FROM residents JOIN tx USING (client_id) GROUP BY ALL
), favourites AS (
    SELECT lat_cell, lon_cell, first(mcc ORDER BY n DESC, mcc) AS top_mcc
    FROM (SELECT lat_cell, lon_cell, mcc, count(*) AS n FROM residents JOIN listed_tx USING (client_id) GROUP BY ALL)
    GROUP BY ALL
)
SELECT people.*, coalesce(amount, 0)::DECIMAL(28,2) AS net_amount, top_mcc
FROM people LEFT JOIN spending USING (lat_cell, lon_cell) LEFT JOIN favourites USING (lat_cell, lon_cell)
