-- Net bytes and edit count per user in 60-second tumbling windows of arrival time.
WITH e AS (SELECT (epoch_us(ingest_ts) // 1000) // 60000 * 60000 AS start_ms, "user", byte_diff FROM page_edits)
SELECT make_timestamp(start_ms * 1000) AS window_start, make_timestamp((start_ms + 60000) * 1000) AS window_end,
       "user", coalesce(sum(byte_diff), 0)::BIGINT AS byte_sum, count(*) AS edits
FROM e GROUP BY start_ms, "user"
