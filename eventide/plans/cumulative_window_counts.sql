-- Rows per key in 2-second windows and the key's rows in all windows so far.
WITH w AS (
    SELECT key, (epoch_us(ingest_ts) // 1000) // 2000 * 2000 AS start_ms, count(*) AS window_count
    FROM counter_ticks GROUP BY ALL
)
SELECT key, make_timestamp(start_ms * 1000) AS window_start, make_timestamp((start_ms + 2000) * 1000) AS window_end,
       window_count,
       sum(window_count) OVER (PARTITION BY key ORDER BY start_ms ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS cumulative_count
FROM w
