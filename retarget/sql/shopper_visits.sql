-- Visits of each shopper, parted by pauses of over 1,800 seconds, and the categories searched but not bought in each.
WITH e AS (SELECT DISTINCT seq, user_id, event_time, category_id, action FROM activity
           WHERE user_id IS NOT NULL AND category_id IS NOT NULL AND (action = 'buy' OR action = 'search' AND product_id IS NOT NULL)),
g AS (SELECT *, coalesce(epoch(event_time) - epoch(lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time, seq)) > 1800, true) AS begins FROM e),
v AS (SELECT *, sum(begins::INT) OVER (PARTITION BY user_id ORDER BY event_time, seq ROWS UNBOUNDED PRECEDING) AS visit FROM g),
c AS (SELECT user_id, visit, category_id, min(event_time) AS t0, max(event_time) AS t1,
             count(*) FILTER (action = 'search') AS s, count(*) FILTER (action = 'buy') AS b FROM v GROUP BY ALL)
SELECT user_id, min(t0) AS visit_start, max(t1) AS visit_end, sum(s)::BIGINT AS searches, sum(b)::BIGINT AS buys,
       coalesce(list(category_id ORDER BY category_id) FILTER (s > 0 AND b = 0), []) AS abandoned
FROM c GROUP BY user_id, visit
