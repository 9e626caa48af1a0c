-- Stored lists of keys without a purchase, followed by the batch's own searches.
WITH st AS (SELECT DISTINCT user_id, category_id, searches FROM search_lists),
b AS (SELECT DISTINCT user_id, category_id FROM activity WHERE action = 'buy' AND user_id IS NOT NULL AND category_id IS NOT NULL),
kept AS (SELECT * FROM st WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.user_id = st.user_id AND b.category_id = st.category_id)),
new AS (SELECT user_id, category_id, list(product_id ORDER BY event_time, product_id) AS searches
        FROM (SELECT DISTINCT seq, event_time, user_id, category_id, product_id FROM activity WHERE action = 'search' AND user_id IS NOT NULL AND category_id IS NOT NULL AND product_id IS NOT NULL)
        GROUP BY user_id, category_id)
SELECT coalesce(k.user_id, n.user_id) AS user_id, coalesce(k.category_id, n.category_id) AS category_id,
       list_concat(coalesce(k.searches, []::BIGINT[]), coalesce(n.searches, []::BIGINT[])) AS searches
FROM kept k FULL OUTER JOIN new n ON k.user_id = n.user_id AND k.category_id = n.category_id
