-- The second white-space separated token of each line, ASCII lower-cased.
SELECT line_no, username FROM (SELECT line_no, translate(nullif(regexp_extract(value, '^[ \t\n\x0B\f\r]*[^ \t\n\x0B\f\r]+[ \t\n\x0B\f\r]+([^ \t\n\x0B\f\r]+)', 1), ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS username FROM name_lines) WHERE username IS NOT NULL
