-- Every stored shopper's four newest rows across categories.
WITH cur AS (SELECT user_id, category_id, event_time, product_id, username, batch_id FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, category_id, event_time
                               ORDER BY batch_id DESC, product_id DESC, (username IS NOT NULL) DESC, username DESC) AS rn
  FROM stored_searches) WHERE rn = 1),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC, category_id ASC) AS rk FROM cur)
SELECT user_id, rk::INTEGER AS rank, category_id, event_time, product_id, username FROM r WHERE rk <= 4
