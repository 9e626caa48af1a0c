-- Typed rows of the legacy log lines that have their file's field count and convert.
WITH f AS (SELECT file_name, line_no, list_transform(string_split(value, ','), lambda x: trim(x)) AS f,
             CASE WHEN starts_with(file_name, 'logs/') THEN 5
                  WHEN starts_with(file_name, 'split/searches_') OR starts_with(file_name, 'split/purchases_') THEN 4 END AS n
      FROM legacy_lines),
t AS (SELECT file_name, line_no,
             timezone('UTC', try_strptime(f[1], '%d/%b/%Y:%H:%M:%S')) AS event_time,
             TRY_CAST(f[2] AS BIGINT) AS user_id, TRY_CAST(f[3] AS BIGINT) AS product_id, TRY_CAST(f[4] AS BIGINT) AS category_id,
             CASE WHEN n = 5 THEN f[5] WHEN starts_with(file_name, 'split/searches_') THEN 'search' ELSE 'buy' END AS action
      FROM f WHERE len(f) = n AND NOT list_contains(f, '')),
rows AS (SELECT * FROM t WHERE event_time IS NOT NULL AND user_id IS NOT NULL AND product_id IS NOT NULL AND category_id IS NOT NULL)
SELECT * FROM rows
