-- Candidate names containing no blocklist word (both lower-cased).
SELECT line_no, username FROM (SELECT line_no, translate(nullif(regexp_extract(value, '^[ \t\n\x0B\f\r]*[^ \t\n\x0B\f\r]+[ \t\n\x0B\f\r]+([^ \t\n\x0B\f\r]+)', 1), ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS username FROM name_lines) n
WHERE username IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM blocklist b
  WHERE contains(n.username, translate(b.word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')))
