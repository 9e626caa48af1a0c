-- Each event with the dictionary name and country of its user id.
SELECT e.seq, e.user_id, e.username, u.username AS dict_username, u.country
FROM (SELECT DISTINCT seq, user_id, username FROM activity) e
LEFT JOIN users u ON u.user_id = e.user_id
