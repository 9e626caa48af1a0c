-- All searches, one per key and second: highest batch, then highest seq.
WITH s AS (SELECT DISTINCT seq, event_time, user_id, category_id, product_id, username, batch_id FROM activity WHERE action = 'search' AND user_id IS NOT NULL AND category_id IS NOT NULL AND product_id IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id, category_id, event_time ORDER BY batch_id DESC, seq DESC) AS rn FROM s)
SELECT seq, event_time, user_id, category_id, product_id, username FROM r WHERE rn = 1
