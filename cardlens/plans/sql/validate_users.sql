SELECT * FROM (
    SELECT id, unnest([
        CASE WHEN id IS NULL THEN 'null_id' END,
        CASE WHEN copies > 1 THEN 'duplicate_id' END,
        CASE WHEN birth_month NOT BETWEEN 1 AND 12 THEN 'bad_month' END,
        CASE WHEN abs(latitude) > 90 OR abs(longitude) > 180 OR isnan(latitude) OR isnan(longitude)
             THEN 'bad_coordinates' END,
        CASE WHEN per_capita_income IS NULL AND trim(raw.per_capita_income, ' ') <> ''
               OR yearly_income IS NULL AND trim(raw.yearly_income, ' ') <> ''
               OR total_debt IS NULL AND trim(raw.total_debt, ' ') <> '' THEN 'bad_money' END,
        CASE WHEN credit_score NOT BETWEEN 300 AND 850 THEN 'bad_score' END,
        CASE WHEN birth_year BETWEEN 1 AND 9999 AND birth_month BETWEEN 1 AND 12
              AND current_age <> floor(((2020::BIGINT - birth_year) * 12 + 2 - birth_month) / 12) THEN 'age_mismatch' END
    ]) AS rule
    FROM (SELECT *, count(id) OVER (PARTITION BY id) AS copies FROM priced_profiles)
)
WHERE rule IS NOT NULL
