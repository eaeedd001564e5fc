WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY delivered_at, file_path, line) AS place,
           count(*) OVER (PARTITION BY transaction_id) AS n_records
    FROM good_records
)
SELECT transaction_id, a.n_records,
       concat_ws(',', if(a.client_id <> b.client_id, 'client_id', NULL),
                 if(a.card_id IS DISTINCT FROM b.card_id, 'card_id', NULL), if(a.ts IS DISTINCT FROM b.ts, 'ts', NULL),
                 if(a.amount IS DISTINCT FROM b.amount, 'amount', NULL), if(a.mcc IS DISTINCT FROM b.mcc, 'mcc', NULL)
       ) AS changed,
       a.file_path AS first_file_path, b.file_path AS last_file_path, a.amount AS first_amount, b.amount AS last_amount
FROM numbered a JOIN numbered b USING (transaction_id)
WHERE a.place = 1 AND b.place = b.n_records AND changed <> ''
