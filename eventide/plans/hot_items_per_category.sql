-- Top 3 viewed items within each category per sliding window, late-drop rule applied.
WITH lines AS (
    SELECT seq, category_id, item_id, behavior, ts_sec * 1000 AS event_ms,
           max(ts_sec * 1000) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max_ms
    FROM user_behavior
),
windows AS (
    SELECT category_id, item_id, prev_max_ms, (event_ms // 300000 - unnest(range(0, 12))) * 300000 AS start_ms
    FROM lines WHERE behavior = 'pv' AND category_id IS NOT NULL
),
counted AS (
    SELECT start_ms, category_id, item_id, count(*) AS view_count FROM windows
    WHERE prev_max_ms IS NULL OR prev_max_ms < start_ms + 3600000
    GROUP BY start_ms, category_id, item_id
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY start_ms, category_id ORDER BY view_count DESC, item_id) AS rank
    FROM counted
)
SELECT make_timestamp(start_ms * 1000) AS window_start,
       make_timestamp((start_ms + 3600000) * 1000) AS window_end,
       category_id, rank::INTEGER AS rank, item_id, view_count
FROM ranked WHERE rank <= 3
