-- Clean, unblocked, distinct names numbered from 1 in code-point order; ids up to 50,000.
WITH n AS (SELECT translate(nullif(regexp_extract(value, '^[ \t\n\x0B\f\r]*[^ \t\n\x0B\f\r]+[ \t\n\x0B\f\r]+([^ \t\n\x0B\f\r]+)', 1), ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS username FROM name_lines),
k AS (SELECT DISTINCT username FROM n
      WHERE username IS NOT NULL AND regexp_full_match(username, '[a-z][a-z0-9]*')
        AND username <> repeat(substr(username, 1, 1), length(username))
        AND NOT EXISTS (SELECT 1 FROM blocklist b
                        WHERE contains(n.username, translate(b.word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')))),
r AS (SELECT row_number() OVER (ORDER BY username) AS user_id, username FROM k)
SELECT user_id::BIGINT AS user_id, username FROM r WHERE user_id <= 50000
