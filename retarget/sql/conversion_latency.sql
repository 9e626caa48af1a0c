-- Keys whose first search came before their first purchase, with the seconds between them.
WITH s AS (SELECT user_id, category_id, min(event_time) AS first_search FROM activity WHERE action = 'search' AND user_id IS NOT NULL AND category_id IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2),
b AS (SELECT user_id, category_id, min(event_time) AS first_buy FROM activity WHERE action = 'buy' AND user_id IS NOT NULL AND category_id IS NOT NULL GROUP BY 1, 2)
SELECT s.user_id, s.category_id, s.first_search, b.first_buy,
       (epoch(b.first_buy) - epoch(s.first_search))::BIGINT AS seconds_to_buy
FROM s JOIN b ON b.user_id = s.user_id AND b.category_id = s.category_id
WHERE s.first_search < b.first_buy
