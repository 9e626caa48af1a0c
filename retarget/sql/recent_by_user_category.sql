-- Every stored key's three newest rows.
WITH cur AS (SELECT user_id, category_id, event_time, product_id, username, batch_id FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, category_id, event_time
                               ORDER BY batch_id DESC, product_id DESC, (username IS NOT NULL) DESC, username DESC) AS rn
  FROM stored_searches) WHERE rn = 1),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id, category_id ORDER BY event_time DESC) AS rk FROM cur)
SELECT user_id, category_id, rk::INTEGER AS rank, event_time, product_id, username FROM r WHERE rk <= 3
