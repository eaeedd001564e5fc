SELECT transaction_id, client_id, amount, deadline
FROM (SELECT *, posted_at + INTERVAL 30 DAYS AS deadline FROM tx) paid
WHERE deadline < (SELECT max(posted_at) FROM tx) AND deadline < (SELECT max(reviewed_at) FROM fraud_reviews)
  AND NOT EXISTS (
      SELECT * FROM fraud_reviews
      WHERE transaction_id = paid.transaction_id AND reviewed_at BETWEEN paid.posted_at AND paid.deadline
  )
