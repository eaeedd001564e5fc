SELECT transaction_id, client_id,
       CASE WHEN c.deleted THEN 'deleted' WHEN NOT c.deleted THEN 'update'
            WHEN u.id IS NOT NULL THEN 'base' ELSE 'none' END AS source,
       update_id,
       CASE source WHEN 'update' THEN c.yearly_income WHEN 'base' THEN u.yearly_income END AS yearly_income,
       CASE source WHEN 'update' THEN c.total_debt WHEN 'base' THEN u.total_debt END AS total_debt,
       CASE source WHEN 'update' THEN c.credit_score WHEN 'base' THEN u.credit_score END AS credit_score
FROM tx
LEFT JOIN updates c ON c.id = client_id AND changed_at <= ts
LEFT JOIN users u ON u.id = client_id
WHERE ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY changed_at DESC, update_id DESC) = 1
