SELECT id, yearly_income, total_debt,
       CASE WHEN is_known THEN (
           SELECT count(*) FROM users WHERE yearly_income > own.yearly_income AND total_debt < own.total_debt
       ) END AS n_better_off,
       CASE WHEN is_known THEN (
           SELECT count(*) FROM users WHERE yearly_income < own.yearly_income AND total_debt > own.total_debt
       ) END AS n_worse_off
FROM (SELECT *, yearly_income IS NOT NULL AND total_debt IS NOT NULL AS is_known FROM users) own
