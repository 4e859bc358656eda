-- Word counts per 5-second window sliding by 1 second on arrival time,
-- splitting at single ASCII white-space characters.
WITH t AS (
    SELECT epoch_us(ingest_ts) // 1000 AS ms, value,
           regexp_replace(value, '[ \t\n\v\f\r]+$', '') AS trimmed
    FROM text_lines
),
a AS (
    SELECT ms, CASE WHEN value = '' THEN [''] WHEN trimmed = '' THEN []::VARCHAR[]
                    ELSE regexp_split_to_array(trimmed, '[ \t\n\v\f\r]') END AS toks
    FROM t
),
w AS (SELECT ms, unnest(toks) AS word FROM a),
x AS (SELECT word, (ms // 1000 - unnest(range(0, 5))) * 1000 AS start_ms FROM w)
SELECT make_timestamp(start_ms * 1000) AS window_start, make_timestamp((start_ms + 5000) * 1000) AS window_end,
       word, count(*) AS count
FROM x GROUP BY start_ms, word
