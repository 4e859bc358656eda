-- Rows per key in 2-second windows and the rows of all keys in windows up to this one.
WITH w AS (
    SELECT key, (epoch_us(ingest_ts) // 1000) // 2000 * 2000 AS start_ms, count(*) AS window_count
    FROM counter_ticks GROUP BY ALL
),
t AS (
    SELECT start_ms, sum(sum(window_count)) OVER (ORDER BY start_ms ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS running_total
    FROM w GROUP BY start_ms
)
SELECT key, make_timestamp(start_ms * 1000) AS window_start, make_timestamp((start_ms + 2000) * 1000) AS window_end,
       window_count, running_total
FROM w JOIN t USING (start_ms)
