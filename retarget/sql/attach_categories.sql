-- Best sellers with their category labels.
WITH c AS (SELECT category_id, product_id, count(*)::BIGINT AS purchase_count
           FROM (SELECT DISTINCT seq, category_id, product_id FROM activity WHERE action = 'buy' AND user_id IS NOT NULL AND category_id IS NOT NULL AND product_id IS NOT NULL)
           GROUP BY category_id, product_id),
r AS (SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY purchase_count DESC, product_id ASC) AS rk FROM c)
SELECT r.category_id, rk::INTEGER AS rank, product_id, purchase_count, g.category
FROM r LEFT JOIN categories g ON g.category_id = r.category_id
WHERE rk <= 4
