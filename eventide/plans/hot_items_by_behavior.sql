-- Top 3 items per sliding window for each well-formed behaviour, late-drop rule applied.
WITH lines AS (
    SELECT seq, item_id, behavior, ts_sec * 1000 AS event_ms,
           max(ts_sec * 1000) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max_ms
    FROM user_behavior
),
windows AS (
    SELECT behavior, item_id, prev_max_ms, (event_ms // 300000 - unnest(range(0, 12))) * 300000 AS start_ms
    FROM lines WHERE behavior IN ('pv', 'cart', 'fav', 'buy')
),
counted AS (
    SELECT behavior, start_ms, item_id, count(*) AS event_count FROM windows
    WHERE prev_max_ms IS NULL OR prev_max_ms < start_ms + 3600000
    GROUP BY behavior, start_ms, item_id
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY behavior, start_ms ORDER BY event_count DESC, item_id) AS rank
    FROM counted
)
SELECT behavior, make_timestamp(start_ms * 1000) AS window_start,
       make_timestamp((start_ms + 3600000) * 1000) AS window_end,
       rank::INTEGER AS rank, item_id, event_count
FROM ranked WHERE rank <= 3
