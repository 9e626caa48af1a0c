-- Events of the shoppers whose country is 'china'.
SELECT e.seq, e.event_time, e.user_id, u.username AS dict_username, e.product_id, e.category_id, e.action
FROM (SELECT DISTINCT seq, event_time, user_id, product_id, category_id, action FROM activity) e
JOIN users u ON u.user_id = e.user_id AND u.country = 'china'
