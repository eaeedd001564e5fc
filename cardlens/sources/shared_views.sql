-- Views that the SQL definitions of the jobs share, each after those that it uses.
-- MONEY(column) stands for the column read as money, under its own name.

-- view priced_profiles: every profile row with money as decimals, and the raw row
SELECT * REPLACE (MONEY(per_capita_income), MONEY(yearly_income), MONEY(total_debt)), user_data AS raw FROM user_data

-- view users: the ids with exactly one distinct profile
SELECT * REPLACE (MONEY(per_capita_income), MONEY(yearly_income), MONEY(total_debt))
FROM (SELECT DISTINCT * FROM user_data WHERE id IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY id) = 1

-- view user_ids: every known id
SELECT DISTINCT id FROM user_data WHERE id IS NOT NULL

-- view updates: each update once
SELECT DISTINCT * REPLACE (MONEY(per_capita_income), MONEY(yearly_income), MONEY(total_debt)) FROM user_updates

-- view cards: each card once
SELECT DISTINCT * REPLACE (MONEY(credit_limit)) FROM card_data

-- view tx: each transaction once
SELECT DISTINCT * REPLACE (MONEY(amount)) FROM transactions_data

-- view fixes: each fix once
SELECT DISTINCT * REPLACE (MONEY(amount)) FROM transaction_fixes

-- view listed_tx: the transactions whose code is in the lookup
SELECT * FROM tx WHERE mcc IN (SELECT mcc FROM mcc_codes)

-- view corrected_tx: the transactions after the fix that counts for each
WITH winners AS (
    SELECT * FROM fixes
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY fixed_at DESC, fix_id DESC) = 1
)
SELECT transaction_id, client_id, card_id, ts, amount, mcc, 'kept' AS origin
FROM tx ANTI JOIN winners USING (transaction_id)
UNION ALL
SELECT transaction_id, client_id, card_id, ts, amount, mcc,
       CASE WHEN transaction_id IN (SELECT transaction_id FROM tx) THEN 'updated' ELSE 'inserted' END
FROM winners WHERE NOT voided

-- view vertices: users, cards and categories
SELECT 'user:' || id AS vid, 'user' AS vtype FROM user_ids
UNION ALL SELECT 'card:' || card_id, 'card' FROM cards
UNION ALL SELECT 'category:' || mcc, 'category' FROM mcc_codes

-- view edges: ownership and spending between existing vertices
SELECT * FROM (
    SELECT 'user:' || client_id AS src, 'card:' || card_id AS dst, 'owns' AS etype,
           1::BIGINT AS n, NULL::DECIMAL(28,2) AS amount
    FROM cards
    UNION ALL
    SELECT 'card:' || card_id, 'category:' || mcc, 'spent_in', count(*), coalesce(sum(amount), 0)::DECIMAL(28,2)
    FROM tx GROUP BY card_id, mcc
)
WHERE src IN (SELECT vid FROM vertices) AND dst IN (SELECT vid FROM vertices)

-- view links: every edge in both directions
SELECT src AS vid, dst AS neighbor, n FROM edges UNION ALL SELECT dst, src, n FROM edges

-- view vertex_activity: the transactions of every vertex
SELECT vid, count(transaction_id) AS n_tx, coalesce(sum(amount), 0)::DECIMAL(28,2) AS net_amount,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM vertices
LEFT JOIN (
    SELECT unnest(['user:' || client_id, 'card:' || card_id, 'category:' || mcc]) AS vid, * FROM tx
) USING (vid)
GROUP BY vid

-- view homes: each user's home, null where it is unknown
SELECT id, CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL AND trim(address, ' ') <> ''
                THEN {'lat': latitude, 'lon': longitude, 'street': lower(regexp_replace(trim(address, ' '), ' +', ' ', 'g'))}
           END AS home
FROM users

-- view located: the users with possible coordinates
SELECT * FROM users WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180

-- view distances: the haversine distance of every ordered pair of different located users
SELECT a.id, b.id AS other,
       2 * 6371.0088 * asin(least(1, sqrt(
           pow(sin(radians(b.latitude - a.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
       ))) AS km
FROM located a JOIN located b ON a.id <> b.id

-- view checked_files: each client file with its client, its lines and its status
SELECT *, CASE WHEN client_id IS NULL THEN 'bad_name'
               WHEN lines = [''] THEN 'empty'
               WHEN lines[1] <> 'transaction_id,card_id,ts,amount,mcc' THEN 'bad_header'
               ELSE 'ok' END AS status
FROM (
    SELECT file_path, delivered_at,
           try_cast(regexp_extract(file_path, '(^|/)client_([0-9]{1,18})_transactions_data[.]csv$', 2) AS BIGINT) AS client_id,
           regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') AS lines
    FROM client_files
)

-- view file_records: each record of an accepted file with its fields as text, and whether it is good
SELECT file_path, delivered_at, client_id, line,
       f[1] AS transaction_id, nullif(f[2], '') AS card_id, nullif(f[3], '') AS ts, f[4] AS amount, nullif(f[5], '') AS mcc,
       is_csv AND len(f) = 5 AND regexp_full_match(f[1], '[0-9]{1,18}') AND regexp_full_match(f[2], '[0-9]{0,18}')
           AND (f[3] = '' OR f[3] > '0001' AND f[3] IS NOT DISTINCT FROM
                strftime(try_strptime(f[3], '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')) AS is_good
FROM (
    SELECT *, regexp_full_match(',' || text, '(,("([^"]|"")*"|[^",]*))*') AS is_csv,
           [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(',' || text, ',("([^"]|"")*"|[^",]*)', 1)] AS f
    FROM (
        SELECT file_path, delivered_at, client_id, unnest(lines) AS text, unnest(range(1, len(lines) + 1)) AS line
        FROM checked_files WHERE status = 'ok'
    )
    WHERE line > 1 AND text <> ''
)

-- view good_records: the good records with typed fields
SELECT * REPLACE (transaction_id::BIGINT AS transaction_id, card_id::BIGINT AS card_id, ts::TIMESTAMP AS ts, MONEY(amount))
FROM file_records WHERE is_good

-- view merchant_places: the merchants most of whose clients live near their median, at the mean of those homes
SELECT merchant_id, degrees(atan2(z, sqrt(x * x + y * y))) AS latitude, degrees(atan2(y, x)) AS longitude
FROM (
    SELECT merchant_id, avg(x) FILTER (is_near) AS x, avg(y) FILTER (is_near) AS y, avg(z) FILTER (is_near) AS z
    FROM (
        SELECT *, pow(x - quantile_disc(x, 0.5) OVER own, 2) + pow(y - quantile_disc(y, 0.5) OVER own, 2)
                  + pow(z - quantile_disc(z, 0.5) OVER own, 2) <= pow(50 / 6371.0088, 2) AS is_near
        FROM (
            SELECT merchant_id, cos(radians(latitude)) * cos(radians(longitude)) AS x,
                   cos(radians(latitude)) * sin(radians(longitude)) AS y, sin(radians(latitude)) AS z
            FROM (SELECT DISTINCT client_id, merchant_id FROM tx WHERE merchant_id IS NOT NULL)
            JOIN located ON id = client_id
        )
        WINDOW own AS (PARTITION BY merchant_id)
    )
    GROUP BY merchant_id
    HAVING count_if(is_near) >= 3 AND 2 * count_if(is_near) > count(*)
)
