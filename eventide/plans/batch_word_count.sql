-- Occurrences of each space-separated token over all lines, empty token included.
WITH t AS (SELECT value, regexp_replace(value, ' +$', '') AS trimmed FROM text_lines),
a AS (
    SELECT CASE WHEN value = '' THEN [''] WHEN trimmed = '' THEN []::VARCHAR[] ELSE string_split(trimmed, ' ') END AS toks
    FROM t
),
w AS (SELECT unnest(toks) AS word FROM a)
SELECT word, count(*) AS count FROM w GROUP BY word
