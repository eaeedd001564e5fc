WITH timeline AS (
    SELECT id, NULL::TIMESTAMP AS valid_from, false AS deleted, address, yearly_income, total_debt, credit_score FROM users
    UNION ALL
    SELECT id, changed_at, deleted, address, yearly_income, total_debt, credit_score FROM updates
    QUALIFY row_number() OVER (PARTITION BY id, changed_at ORDER BY update_id DESC) = 1
), turns AS (
    SELECT * FROM (SELECT *, json_array(deleted, address, yearly_income::VARCHAR, total_debt::VARCHAR, credit_score) AS state
                   FROM timeline)
    QUALIFY deleted OR state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY valid_from NULLS FIRST)
)
SELECT id, count(*) FILTER (WHERE NOT deleted) OVER w::INT AS version, valid_from, lead(valid_from) OVER w AS valid_to,
       address, yearly_income, total_debt, credit_score
FROM turns
WINDOW w AS (PARTITION BY id ORDER BY valid_from NULLS FIRST)
QUALIFY NOT deleted
