-- Row counts after each stage of the batch job.
WITH ev AS (SELECT DISTINCT * FROM activity),
b AS (SELECT DISTINCT user_id, category_id FROM activity WHERE action = 'buy' AND user_id IS NOT NULL AND category_id IS NOT NULL),
s AS (SELECT * FROM ev WHERE action = 'search' AND user_id IS NOT NULL AND category_id IS NOT NULL AND product_id IS NOT NULL),
u AS (SELECT * FROM s WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.user_id = s.user_id AND b.category_id = s.category_id))
SELECT 'input' AS stage, (SELECT count(*) FROM activity)::BIGINT AS row_count
UNION ALL SELECT 'events', (SELECT count(DISTINCT seq) FROM activity)::BIGINT
UNION ALL SELECT 'buys', (SELECT count(*) FROM ev WHERE action = 'buy' AND user_id IS NOT NULL AND category_id IS NOT NULL)::BIGINT
UNION ALL SELECT 'searches', (SELECT count(*) FROM s)::BIGINT
UNION ALL SELECT 'unconverted', (SELECT count(*) FROM u)::BIGINT
UNION ALL SELECT 'targets', (SELECT count(*) FROM (SELECT DISTINCT user_id, category_id, event_time FROM u))::BIGINT
UNION ALL SELECT 'purchase_counts', (SELECT count(*) FROM (SELECT DISTINCT category_id, product_id FROM activity WHERE action = 'buy' AND user_id IS NOT NULL AND category_id IS NOT NULL AND product_id IS NOT NULL))::BIGINT
