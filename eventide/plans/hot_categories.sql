-- Top 3 viewed categories per sliding window with the late-drop rule.
WITH lines AS (
    SELECT seq, category_id, behavior, ts_sec * 1000 AS event_ms,
           max(ts_sec * 1000) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max_ms
    FROM user_behavior
),
windows AS (
    SELECT category_id, prev_max_ms, (event_ms // 300000 - unnest(range(0, 12))) * 300000 AS start_ms
    FROM lines WHERE behavior = 'pv' AND category_id IS NOT NULL
),
counted AS (
    SELECT start_ms, category_id, count(*) AS view_count FROM windows
    WHERE prev_max_ms IS NULL OR prev_max_ms < start_ms + 3600000
    GROUP BY start_ms, category_id
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY start_ms ORDER BY view_count DESC, category_id) AS rank FROM counted
)
SELECT make_timestamp(start_ms * 1000) AS window_start,
       make_timestamp((start_ms + 3600000) * 1000) AS window_end,
       rank::INTEGER AS rank, category_id, view_count
FROM ranked WHERE rank <= 3
