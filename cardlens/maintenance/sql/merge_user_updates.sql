SELECT *, NULL::TIMESTAMP AS changed_at FROM users ANTI JOIN updates USING (id)
UNION ALL BY NAME
SELECT * EXCLUDE (update_id, deleted) FROM updates
QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, update_id DESC) = 1 AND NOT deleted
