SELECT min(id) AS household_id, count(*) AS n_users,
       coalesce(sum(yearly_income), 0)::DECIMAL(28,2) AS income_sum,
       coalesce(sum(total_debt), 0)::DECIMAL(28,2) AS debt_sum,
       coalesce(sum(n_cards), 0)::BIGINT AS n_cards,
       coalesce(sum(amount), 0)::DECIMAL(28,2) AS net_amount
FROM users
JOIN homes USING (id)
LEFT JOIN (SELECT client_id AS id, count(*) AS n_cards FROM cards GROUP BY ALL) USING (id)
LEFT JOIN (SELECT client_id AS id, sum(amount) AS amount FROM tx GROUP BY ALL) USING (id)
GROUP BY home, CASE WHEN home IS NULL THEN id END
