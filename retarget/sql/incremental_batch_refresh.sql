-- The stored table after applying every batch in order: a key keeps only rows written after its last purchase
-- batch (stored rows only when it never bought); per key and second the latest batch, then arrival, wins.
WITH cur AS (SELECT user_id, category_id, event_time, product_id, username, batch_id FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, category_id, event_time
                               ORDER BY batch_id DESC, product_id DESC, (username IS NOT NULL) DESC, username DESC) AS rn
  FROM stored_searches) WHERE rn = 1),
l AS (SELECT user_id, category_id, max(batch_id) AS last_buy FROM activity WHERE action = 'buy' AND user_id IS NOT NULL AND category_id IS NOT NULL GROUP BY user_id, category_id),
s AS (SELECT DISTINCT seq, event_time, user_id, category_id, product_id, username, batch_id FROM activity WHERE action = 'search' AND user_id IS NOT NULL AND category_id IS NOT NULL AND product_id IS NOT NULL),
cand AS (
  SELECT c.user_id, c.category_id, c.event_time, c.product_id, c.username, -1 AS b, -1 AS sq FROM cur c
  WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.user_id = c.user_id AND l.category_id = c.category_id)
  UNION ALL
  SELECT s.user_id, s.category_id, s.event_time, s.product_id, s.username, s.batch_id, s.seq FROM s
  LEFT JOIN l ON l.user_id = s.user_id AND l.category_id = s.category_id
  WHERE l.last_buy IS NULL OR s.batch_id > l.last_buy),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id, category_id, event_time ORDER BY b DESC, sq DESC) AS rn FROM cand)
SELECT user_id, category_id, event_time, product_id, username FROM r WHERE rn = 1
