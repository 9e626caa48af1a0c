-- The four newest deduplicated unconverted searches of every shopper.
WITH s AS (SELECT DISTINCT seq, event_time, user_id, category_id, product_id, username, batch_id FROM activity WHERE action = 'search' AND user_id IS NOT NULL AND category_id IS NOT NULL AND product_id IS NOT NULL),
b AS (SELECT DISTINCT user_id, category_id FROM activity WHERE action = 'buy' AND user_id IS NOT NULL AND category_id IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id, category_id, event_time ORDER BY batch_id DESC, seq DESC) AS rn
      FROM s WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.user_id = s.user_id AND b.category_id = s.category_id)),
d AS (SELECT * FROM r WHERE rn = 1),
k AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC, category_id ASC) AS rk FROM d)
SELECT user_id, rk::INTEGER AS rank, category_id, event_time, product_id, username, seq FROM k WHERE rk <= 4
