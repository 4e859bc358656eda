-- One text block per leaderboard window, items labelled from No0.
WITH lines AS (
    SELECT seq, item_id, behavior, ts_sec * 1000 AS event_ms,
           max(ts_sec * 1000) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max_ms
    FROM user_behavior
),
windows AS (
    SELECT item_id, prev_max_ms, (event_ms // 300000 - unnest(range(0, 12))) * 300000 AS start_ms
    FROM lines WHERE behavior = 'pv'
),
counted AS (
    SELECT start_ms, item_id, count(*) AS view_count FROM windows
    WHERE prev_max_ms IS NULL OR prev_max_ms < start_ms + 3600000
    GROUP BY start_ms, item_id
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY start_ms ORDER BY view_count DESC, item_id) AS rank FROM counted
)
SELECT make_timestamp((start_ms + 3600000) * 1000) AS window_end,
       repeat('=', 36) || chr(10) || '时间: '
       || strftime(make_timestamp((start_ms + 3600000 - 1) * 1000), '%Y-%m-%d %H:%M:%S.%g') || chr(10)
       || string_agg('No' || (rank - 1) || ':  商品ID=' || item_id || '  浏览量=' || view_count || chr(10), '' ORDER BY rank)
       || repeat('=', 36) || chr(10) || chr(10) AS report
FROM ranked WHERE rank <= 3
GROUP BY start_ms
