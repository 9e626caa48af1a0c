-- Stored rows of user 7 on 2026-02-25 (UTC).
WITH cur AS (SELECT user_id, category_id, event_time, product_id, username, batch_id FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, category_id, event_time
                               ORDER BY batch_id DESC, product_id DESC, (username IS NOT NULL) DESC, username DESC) AS rn
  FROM stored_searches) WHERE rn = 1)
SELECT user_id, category_id, event_time, product_id, username FROM cur
WHERE user_id = 7 AND event_time >= TIMESTAMPTZ '2026-02-25 00:00:00+00' AND event_time < TIMESTAMPTZ '2026-02-26 00:00:00+00'
