-- Top 3 named editors per 60-second window by net bytes, then edits, then name.
WITH e AS (SELECT (epoch_us(ingest_ts) // 1000) // 60000 * 60000 AS start_ms, "user", byte_diff FROM page_edits),
v AS (
    SELECT start_ms, "user", coalesce(sum(byte_diff), 0)::BIGINT AS byte_sum, count(*) AS edits
    FROM e WHERE "user" IS NOT NULL GROUP BY start_ms, "user"
),
r AS (SELECT *, row_number() OVER (PARTITION BY start_ms ORDER BY byte_sum DESC, edits DESC, "user" COLLATE "C") AS rank FROM v)
SELECT make_timestamp(start_ms * 1000) AS window_start, make_timestamp((start_ms + 60000) * 1000) AS window_end,
       rank::INTEGER AS rank, "user", byte_sum, edits
FROM r WHERE rank <= 3
