-- One message per event: no key, the six-field CSV line as value.
SELECT DISTINCT seq, NULL::VARCHAR AS msg_key, concat_ws(',', CASE WHEN strftime(event_time AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') IS NULL THEN '' WHEN regexp_matches(strftime(event_time AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S'), '[,"\r\n]|^[ \t\n\x0B\f\r]|[ \t\n\x0B\f\r]$') THEN '"' || replace(strftime(event_time AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S'), '"', '""') || '"' ELSE strftime(event_time AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') END, CASE WHEN username IS NULL THEN '' WHEN regexp_matches(username, '[,"\r\n]|^[ \t\n\x0B\f\r]|[ \t\n\x0B\f\r]$') THEN '"' || replace(username, '"', '""') || '"' ELSE username END, CASE WHEN CAST(user_id AS VARCHAR) IS NULL THEN '' WHEN regexp_matches(CAST(user_id AS VARCHAR), '[,"\r\n]|^[ \t\n\x0B\f\r]|[ \t\n\x0B\f\r]$') THEN '"' || replace(CAST(user_id AS VARCHAR), '"', '""') || '"' ELSE CAST(user_id AS VARCHAR) END, CASE WHEN CAST(product_id AS VARCHAR) IS NULL THEN '' WHEN regexp_matches(CAST(product_id AS VARCHAR), '[,"\r\n]|^[ \t\n\x0B\f\r]|[ \t\n\x0B\f\r]$') THEN '"' || replace(CAST(product_id AS VARCHAR), '"', '""') || '"' ELSE CAST(product_id AS VARCHAR) END, CASE WHEN CAST(category_id AS VARCHAR) IS NULL THEN '' WHEN regexp_matches(CAST(category_id AS VARCHAR), '[,"\r\n]|^[ \t\n\x0B\f\r]|[ \t\n\x0B\f\r]$') THEN '"' || replace(CAST(category_id AS VARCHAR), '"', '""') || '"' ELSE CAST(category_id AS VARCHAR) END, CASE WHEN action IS NULL THEN '' WHEN regexp_matches(action, '[,"\r\n]|^[ \t\n\x0B\f\r]|[ \t\n\x0B\f\r]$') THEN '"' || replace(action, '"', '""') || '"' ELSE action END) AS value FROM activity
