-- Rows whose action is exactly 'buy'.
SELECT seq, user_id, category_id, product_id FROM activity WHERE action = 'buy'
