-- Persistent unconverted keys counted per shopper country and category.
WITH s AS (SELECT DISTINCT seq, user_id, category_id FROM activity WHERE action = 'search' AND user_id IS NOT NULL AND category_id IS NOT NULL AND product_id IS NOT NULL),
b AS (SELECT DISTINCT user_id, category_id FROM activity WHERE action = 'buy' AND user_id IS NOT NULL AND category_id IS NOT NULL),
p AS (SELECT user_id, category_id FROM s WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.user_id = s.user_id AND b.category_id = s.category_id) GROUP BY user_id, category_id HAVING count(*) >= 3)
SELECT u.country, p.category_id, g.category, count(*)::BIGINT AS shoppers
FROM p LEFT JOIN users u ON u.user_id = p.user_id
LEFT JOIN categories g ON g.category_id = p.category_id
GROUP BY u.country, p.category_id, g.category
