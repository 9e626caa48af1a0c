-- Unconverted keys with at least three search events.
WITH s AS (SELECT DISTINCT seq, user_id, category_id FROM activity WHERE action = 'search' AND user_id IS NOT NULL AND category_id IS NOT NULL AND product_id IS NOT NULL),
b AS (SELECT DISTINCT user_id, category_id FROM activity WHERE action = 'buy' AND user_id IS NOT NULL AND category_id IS NOT NULL)
SELECT user_id, category_id, count(*)::BIGINT AS search_count
FROM s
WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.user_id = s.user_id AND b.category_id = s.category_id)
GROUP BY user_id, category_id
HAVING count(*) >= 3
