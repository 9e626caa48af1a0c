-- Candidate names that are ASCII alphanumeric, start with a letter and are not one repeated character.
SELECT line_no, username FROM (SELECT line_no, translate(nullif(regexp_extract(value, '^[ \t\n\x0B\f\r]*[^ \t\n\x0B\f\r]+[ \t\n\x0B\f\r]+([^ \t\n\x0B\f\r]+)', 1), ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS username FROM name_lines)
WHERE username IS NOT NULL AND regexp_full_match(username, '[a-z][a-z0-9]*')
  AND username <> repeat(substr(username, 1, 1), length(username))
