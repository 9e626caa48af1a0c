-- Per request: recent unconverted searches, else best sellers of the category.
WITH s AS (SELECT DISTINCT seq, event_time, user_id, category_id, product_id, username, batch_id FROM activity WHERE action = 'search' AND user_id IS NOT NULL AND category_id IS NOT NULL AND product_id IS NOT NULL),
b AS (SELECT DISTINCT user_id, category_id FROM activity WHERE action = 'buy' AND user_id IS NOT NULL AND category_id IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id, category_id, event_time ORDER BY batch_id DESC, seq DESC) AS rn
      FROM s WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.user_id = s.user_id AND b.category_id = s.category_id)),
d AS (SELECT * FROM r WHERE rn = 1),
t2 AS (SELECT *, row_number() OVER (PARTITION BY user_id, category_id ORDER BY event_time DESC) AS rk FROM d),
t3 AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC, category_id ASC) AS rk FROM d),
c AS (SELECT category_id, product_id, count(*) AS n
      FROM (SELECT DISTINCT seq, category_id, product_id FROM activity WHERE action = 'buy' AND user_id IS NOT NULL AND category_id IS NOT NULL AND product_id IS NOT NULL)
      GROUP BY category_id, product_id),
t4 AS (SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY n DESC, product_id ASC) AS rk FROM c),
q AS (SELECT * FROM ad_requests WHERE category_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM b WHERE b.user_id = ad_requests.user_id AND b.category_id = ad_requests.category_id)),
recent AS (SELECT q.request_id, t2.rk, t2.product_id, 'recent' AS source
           FROM q JOIN t2 ON t2.user_id = q.user_id AND t2.category_id = q.category_id WHERE t2.rk <= 3),
popular AS (SELECT q.request_id, t4.rk, t4.product_id, 'popular' AS source
            FROM q JOIN t4 ON t4.category_id = q.category_id
            WHERE t4.rk <= 4 AND NOT EXISTS (SELECT 1 FROM d WHERE d.user_id = q.user_id AND d.category_id = q.category_id)),
by_user AS (SELECT a.request_id, t3.rk, t3.product_id, 'recent' AS source
            FROM ad_requests a JOIN t3 ON t3.user_id = a.user_id WHERE a.category_id IS NULL AND t3.rk <= 4)
SELECT request_id, rk::INTEGER AS rank, product_id, source FROM recent
UNION ALL SELECT request_id, rk::INTEGER, product_id, source FROM popular
UNION ALL SELECT request_id, rk::INTEGER, product_id, source FROM by_user
