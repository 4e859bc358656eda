WITH reads AS (
  SELECT *, coalesce((SELECT min(clock_ts) FROM edit_triggers WHERE read_until >= ingest_ts),
                     (SELECT max(clock_ts) FROM edit_triggers)) AS processed_at
  FROM page_edits
)
SELECT time_bucket(INTERVAL 60 SECOND, processed_at) AS window_start,
       time_bucket(INTERVAL 60 SECOND, processed_at) + INTERVAL 60 SECOND AS window_end,
       "user", CAST(coalesce(sum(byte_diff), 0) AS BIGINT) AS byte_sum, count(*) AS edits
FROM reads GROUP BY ALL
