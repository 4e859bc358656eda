-- Lines whose event time is behind the largest event time of earlier lines,
-- with how many of their 12 sliding windows had already closed.
WITH lines AS (
    SELECT seq, item_id, behavior, ts_sec * 1000 AS event_ms,
           max(ts_sec * 1000) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max_ms
    FROM user_behavior
)
SELECT seq, item_id, behavior, event_ms, prev_max_ms, prev_max_ms - event_ms AS lag_ms,
       (SELECT count(*) FROM range(0, 12) t(i)
         WHERE (event_ms // 300000 - i) * 300000 + 3600000 <= prev_max_ms)::INTEGER AS windows_dropped
FROM lines WHERE event_ms < prev_max_ms
