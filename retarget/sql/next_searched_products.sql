-- The four products most often searched directly after each product, by the same shopper in the same category.
WITH s AS (SELECT DISTINCT seq, user_id, category_id, event_time, product_id FROM activity
           WHERE action = 'search' AND user_id IS NOT NULL AND category_id IS NOT NULL AND product_id IS NOT NULL),
p AS (SELECT product_id, lead(product_id) OVER (PARTITION BY user_id, category_id ORDER BY event_time, seq) AS next_product_id FROM s),
c AS (SELECT product_id, next_product_id, count(*) AS pair_count FROM p WHERE product_id <> next_product_id GROUP BY ALL)
SELECT product_id, (row_number() OVER (PARTITION BY product_id ORDER BY pair_count DESC, next_product_id))::INT AS rank, next_product_id, pair_count
FROM c QUALIFY rank <= 4
