SELECT vid, coalesce(address, description) AS text, latitude, longitude, credit_score, yearly_income,
       n_tx, net_amount, first_ts, last_ts
FROM vertex_activity
LEFT JOIN users ON vid = 'user:' || id
LEFT JOIN mcc_codes ON vid = 'category:' || mcc
