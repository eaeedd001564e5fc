SELECT id,
       total_debt::DOUBLE / nullif(yearly_income, 0)::DOUBLE AS debt_to_income,
       yearly_income::DOUBLE / nullif(per_capita_income, 0)::DOUBLE AS income_to_per_capita,
       try_cast(floor(credit_score / 50) * 50 AS INT) AS credit_band
FROM priced_profiles
