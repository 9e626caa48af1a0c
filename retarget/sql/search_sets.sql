-- Distinct searched products of every key, ascending.
SELECT user_id, category_id, list(DISTINCT product_id ORDER BY product_id) AS searches
FROM activity WHERE action = 'search' AND user_id IS NOT NULL AND category_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY user_id, category_id
