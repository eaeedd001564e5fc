SELECT id, age_band,
       CASE WHEN yearly_income IS NOT NULL
            THEN cume_dist() OVER (PARTITION BY age_band, yearly_income IS NULL ORDER BY yearly_income) END AS income_pct,
       CASE WHEN total_debt IS NOT NULL
            THEN cume_dist() OVER (PARTITION BY age_band, total_debt IS NULL ORDER BY total_debt) END AS debt_pct,
       CASE WHEN score IS NOT NULL
            THEN cume_dist() OVER (PARTITION BY age_band, score IS NULL ORDER BY score) END AS score_pct
FROM (
    SELECT *, try_cast(floor(current_age / 10) * 10 AS INT) AS age_band,
           CASE WHEN credit_score BETWEEN 300 AND 850 THEN credit_score END AS score
    FROM users
)
