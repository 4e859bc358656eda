-- Tokens of each line split at single spaces, Java-style: trailing empty tokens dropped.
WITH t AS (SELECT line_id, value, regexp_replace(value, ' +$', '') AS trimmed FROM text_lines),
a AS (
    SELECT line_id,
           CASE WHEN value = '' THEN [''] WHEN trimmed = '' THEN []::VARCHAR[] ELSE string_split(trimmed, ' ') END AS toks
    FROM t
)
SELECT line_id, (generate_subscripts(toks, 1) - 1)::INTEGER AS pos, unnest(toks) AS token FROM a
