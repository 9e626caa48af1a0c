-- Keys with a purchase: event count, first and last purchase time.
SELECT user_id, category_id, count(*)::BIGINT AS buy_count, min(event_time) AS first_buy, max(event_time) AS last_buy
FROM (SELECT DISTINCT seq, user_id, category_id, event_time FROM activity WHERE action = 'buy' AND user_id IS NOT NULL AND category_id IS NOT NULL)
GROUP BY user_id, category_id
