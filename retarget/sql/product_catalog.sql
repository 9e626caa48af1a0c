-- 100,000 product ids per category: prefix, then the unpadded index.
SELECT c.category_id::BIGINT AS category_id, i.range::BIGINT AS product_index,
       CAST((CASE WHEN c.category_id = 10 THEN '100' ELSE repeat(CAST(c.category_id AS VARCHAR), 3) END)
            || CAST(i.range AS VARCHAR) AS BIGINT) AS product_id,
       c.category
FROM categories c, range(100000) i
