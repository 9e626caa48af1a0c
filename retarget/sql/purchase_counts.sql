-- Purchase events (distinct seq) per category and product.
SELECT category_id, product_id, count(*)::BIGINT AS purchase_count
FROM (SELECT DISTINCT seq, category_id, product_id FROM activity WHERE action = 'buy' AND user_id IS NOT NULL AND category_id IS NOT NULL AND product_id IS NOT NULL)
GROUP BY category_id, product_id
