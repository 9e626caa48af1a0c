-- Rows whose action is exactly 'search'.
SELECT seq, event_time, user_id, category_id, product_id, username FROM activity WHERE action = 'search'
