-- Each product id of the log with the category of its prefix.
SELECT DISTINCT product_id, (CASE substr(CAST(product_id AS VARCHAR), 1, 3) WHEN '111' THEN 1 WHEN '222' THEN 2 WHEN '333' THEN 3 WHEN '444' THEN 4 WHEN '555' THEN 5 WHEN '666' THEN 6 WHEN '777' THEN 7 WHEN '888' THEN 8 WHEN '999' THEN 9 WHEN '100' THEN 10 END)::BIGINT AS category_id FROM activity WHERE product_id IS NOT NULL
