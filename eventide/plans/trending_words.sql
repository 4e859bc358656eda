-- Top 3 non-empty words per sliding 5-second window, ties by word.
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
x AS (SELECT word, (ms // 1000 - unnest(range(0, 5))) * 1000 AS start_ms FROM w),
c AS (SELECT start_ms, word, count(*) AS count FROM x WHERE word <> '' GROUP BY start_ms, word),
r AS (SELECT *, row_number() OVER (PARTITION BY start_ms ORDER BY count DESC, word COLLATE "C") AS rank FROM c)
SELECT make_timestamp(start_ms * 1000) AS window_start, make_timestamp((start_ms + 5000) * 1000) AS window_end,
       rank::INTEGER AS rank, word, count
FROM r WHERE rank <= 3
