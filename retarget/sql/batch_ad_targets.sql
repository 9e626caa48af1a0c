-- The stored table after the batch run: new unconverted searches replace stored rows of the same key and second.
WITH cur AS (SELECT user_id, category_id, event_time, product_id, username, batch_id FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, category_id, event_time
                               ORDER BY batch_id DESC, product_id DESC, (username IS NOT NULL) DESC, username DESC) AS rn
  FROM stored_searches) WHERE rn = 1),
s AS (SELECT DISTINCT seq, event_time, user_id, category_id, product_id, username, batch_id FROM activity WHERE action = 'search' AND user_id IS NOT NULL AND category_id IS NOT NULL AND product_id IS NOT NULL),
b AS (SELECT DISTINCT user_id, category_id FROM activity WHERE action = 'buy' AND user_id IS NOT NULL AND category_id IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id, category_id, event_time ORDER BY batch_id DESC, seq DESC) AS rn
      FROM s WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.user_id = s.user_id AND b.category_id = s.category_id)),
n AS (SELECT user_id, category_id, event_time, product_id, username FROM r WHERE rn = 1)
SELECT * FROM n
UNION ALL
SELECT user_id, category_id, event_time, product_id, username FROM cur c
WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.user_id = c.user_id AND n.category_id = c.category_id AND n.event_time = c.event_time)
