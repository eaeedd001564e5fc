SELECT grouping(gender, credit_band)::INT AS gid, gender, credit_band, count(*) AS n_users,
       coalesce(sum(yearly_income), 0)::DECIMAL(28,2) AS income_sum,
       coalesce(sum(total_debt), 0)::DECIMAL(28,2) AS debt_sum
FROM (SELECT *, try_cast(floor(credit_score / 50) * 50 AS INT) AS credit_band FROM users)
GROUP BY CUBE (gender, credit_band)
