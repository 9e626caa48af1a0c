-- Events whose category is missing or disagrees with the product id's prefix.
WITH c AS (SELECT DISTINCT seq, product_id, category_id, action, CASE substr(CAST(product_id AS VARCHAR), 1, 3) WHEN '111' THEN 1 WHEN '222' THEN 2 WHEN '333' THEN 3 WHEN '444' THEN 4 WHEN '555' THEN 5 WHEN '666' THEN 6 WHEN '777' THEN 7 WHEN '888' THEN 8 WHEN '999' THEN 9 WHEN '100' THEN 10 END AS pc FROM activity)
SELECT seq, product_id, category_id, pc::BIGINT AS expected_category_id, action
FROM c
WHERE product_id IS NOT NULL AND (category_id IS NULL OR pc IS NULL OR pc <> category_id)
