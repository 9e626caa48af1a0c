-- The table left by applying each archive batch in order: searches survive when their key did not buy in the
-- same batch; per key and second the latest batch, then the latest arrival, wins.
WITH s AS (SELECT DISTINCT seq, event_time, user_id, category_id, product_id, username, batch_id FROM activity WHERE action = 'search' AND user_id IS NOT NULL AND category_id IS NOT NULL AND product_id IS NOT NULL),
bb AS (SELECT DISTINCT user_id, category_id, batch_id FROM activity WHERE action = 'buy' AND user_id IS NOT NULL AND category_id IS NOT NULL),
k AS (SELECT * FROM s WHERE NOT EXISTS (SELECT 1 FROM bb WHERE bb.user_id = s.user_id AND bb.category_id = s.category_id
                                        AND bb.batch_id = s.batch_id)),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id, category_id, event_time ORDER BY batch_id DESC, seq DESC) AS rn FROM k)
SELECT user_id, category_id, event_time, product_id, username FROM r WHERE rn = 1
