-- Purchase events per product, whatever the category.
SELECT product_id, count(*)::BIGINT AS purchase_count
FROM (SELECT DISTINCT seq, product_id FROM activity WHERE action = 'buy' AND user_id IS NOT NULL AND category_id IS NOT NULL AND product_id IS NOT NULL)
GROUP BY product_id
