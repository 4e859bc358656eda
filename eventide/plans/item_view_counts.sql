-- View counts per item and 60-minute window sliding by 5 minutes, with the
-- late-drop rule of the leaderboard.
WITH lines AS (
    SELECT seq, item_id, behavior, ts_sec * 1000 AS event_ms,
           max(ts_sec * 1000) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max_ms
    FROM user_behavior
),
windows AS (
    SELECT item_id, prev_max_ms, (event_ms // 300000 - unnest(range(0, 12))) * 300000 AS start_ms
    FROM lines WHERE behavior = 'pv'
)
SELECT make_timestamp(start_ms * 1000) AS window_start,
       make_timestamp((start_ms + 3600000) * 1000) AS window_end,
       item_id, count(*) AS view_count
FROM windows
WHERE prev_max_ms IS NULL OR prev_max_ms < start_ms + 3600000
GROUP BY start_ms, item_id
