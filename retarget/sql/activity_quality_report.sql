-- Events (distinct seq) breaking each expectation of the log format.
WITH ev AS (SELECT DISTINCT * FROM activity),
c AS (SELECT *, CASE substr(CAST(product_id AS VARCHAR), 1, 3) WHEN '111' THEN 1 WHEN '222' THEN 2 WHEN '333' THEN 3 WHEN '444' THEN 4 WHEN '555' THEN 5 WHEN '666' THEN 6 WHEN '777' THEN 7 WHEN '888' THEN 8 WHEN '999' THEN 9 WHEN '100' THEN 10 END AS pc FROM ev)
SELECT 'repeated_row' AS "check", ((SELECT count(*) FROM activity) - (SELECT count(*) FROM ev))::BIGINT AS event_count
UNION ALL SELECT 'null_user', count(*) FILTER (WHERE user_id IS NULL)::BIGINT FROM c
UNION ALL SELECT 'null_category', count(*) FILTER (WHERE category_id IS NULL)::BIGINT FROM c
UNION ALL SELECT 'null_product', count(*) FILTER (WHERE product_id IS NULL)::BIGINT FROM c
UNION ALL SELECT 'null_action', count(*) FILTER (WHERE action IS NULL)::BIGINT FROM c
UNION ALL SELECT 'null_username', count(*) FILTER (WHERE username IS NULL)::BIGINT FROM c
UNION ALL SELECT 'unknown_action', count(*) FILTER (WHERE action IS NOT NULL AND action NOT IN ('search', 'buy'))::BIGINT FROM c
UNION ALL SELECT 'category_out_of_range', count(*) FILTER (WHERE category_id IS NOT NULL AND (category_id < 1 OR category_id > 10))::BIGINT FROM c
UNION ALL SELECT 'category_mismatch', count(*) FILTER (WHERE product_id IS NOT NULL AND category_id IS NOT NULL AND (pc IS NULL OR pc <> category_id))::BIGINT FROM c
UNION ALL SELECT 'late_arrival', count(*) FILTER (WHERE batch_id > floor((epoch(event_time) - epoch(TIMESTAMPTZ '2026-03-01 00:00:00+00')) / 86400))::BIGINT FROM c
