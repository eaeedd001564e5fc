SELECT id, per_capita_income, yearly_income, total_debt,
       concat_ws(',',
           CASE WHEN per_capita_income IS NULL AND trim(raw.per_capita_income, ' ') <> '' THEN 'per_capita_income' END,
           CASE WHEN yearly_income IS NULL AND trim(raw.yearly_income, ' ') <> '' THEN 'yearly_income' END,
           CASE WHEN total_debt IS NULL AND trim(raw.total_debt, ' ') <> '' THEN 'total_debt' END) AS money_errors
FROM priced_profiles
