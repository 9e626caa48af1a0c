-- Per category: distinct searchers, distinct buyers, and searchers who never bought there.
WITH s AS (SELECT DISTINCT user_id, category_id FROM activity WHERE action = 'search' AND user_id IS NOT NULL AND category_id IS NOT NULL AND product_id IS NOT NULL),
b AS (SELECT DISTINCT user_id, category_id FROM activity WHERE action = 'buy' AND user_id IS NOT NULL AND category_id IS NOT NULL),
k AS (SELECT user_id, category_id FROM s UNION SELECT user_id, category_id FROM b)
SELECT k.category_id,
       count(s.user_id)::BIGINT AS searchers,
       count(b.user_id)::BIGINT AS buyers,
       count(*) FILTER (WHERE s.user_id IS NOT NULL AND b.user_id IS NULL)::BIGINT AS unconverted_searchers
FROM k
LEFT JOIN s ON s.user_id = k.user_id AND s.category_id = k.category_id
LEFT JOIN b ON b.user_id = k.user_id AND b.category_id = k.category_id
GROUP BY k.category_id
