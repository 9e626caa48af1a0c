-- Stored rows of keys not listed in deletions.
WITH cur AS (SELECT user_id, category_id, event_time, product_id, username, batch_id FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, category_id, event_time
                               ORDER BY batch_id DESC, product_id DESC, (username IS NOT NULL) DESC, username DESC) AS rn
  FROM stored_searches) WHERE rn = 1)
SELECT * FROM cur c
WHERE NOT EXISTS (SELECT 1 FROM deletions d WHERE d.user_id = c.user_id AND d.category_id = c.category_id)
