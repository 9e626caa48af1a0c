-- Stored rows as one product list per key, oldest first.
WITH cur AS (SELECT user_id, category_id, event_time, product_id, username, batch_id FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, category_id, event_time
                               ORDER BY batch_id DESC, product_id DESC, (username IS NOT NULL) DESC, username DESC) AS rn
  FROM stored_searches) WHERE rn = 1)
SELECT user_id, category_id, list(product_id ORDER BY event_time) AS searches FROM cur GROUP BY user_id, category_id
