-- Searched products of every key, by time then product.
SELECT user_id, category_id, list(product_id ORDER BY event_time, product_id) AS searches
FROM (SELECT DISTINCT seq, event_time, user_id, category_id, product_id FROM activity WHERE action = 'search' AND user_id IS NOT NULL AND category_id IS NOT NULL AND product_id IS NOT NULL)
GROUP BY user_id, category_id
