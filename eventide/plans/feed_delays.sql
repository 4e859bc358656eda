-- Delay from event to arrival per feed and day: nearest-rank percentiles of the timed messages.
WITH e AS (SELECT topic, timestamp, CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS txt FROM entity_messages),
arrivals AS (
    SELECT 'logins' AS feed, delivered_at AS arrived,
           CASE WHEN coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false)
                THEN epoch_us(try_strptime(body->>'$.loginTime', '%b %d, %Y %I:%M:%S %p')) // 1000 END AS event_ms
    FROM login_messages
    UNION ALL
    SELECT topic, timestamp, CASE WHEN coalesce(CASE WHEN json_valid(txt) THEN json_type(txt) = 'OBJECT' END, false)
                                  THEN TRY_CAST(txt->>'$.create_time' AS BIGINT) END FROM e
    UNION ALL
    SELECT 'edits', ingest_ts, epoch_us(event_ts) // 1000 FROM page_edits
),
d AS (SELECT feed, CAST(arrived AS DATE) AS day, epoch_us(arrived) // 1000 - event_ms AS delay FROM arrivals),
r AS (SELECT *, row_number() OVER (PARTITION BY feed, day ORDER BY delay NULLS LAST) AS place, count(delay) OVER (PARTITION BY feed, day) AS timed FROM d)
SELECT feed, day, count(*) AS messages, count(*) - count(delay) AS untimed,
       min(delay) FILTER (place * 100 >= 50 * timed) AS p50_ms, min(delay) FILTER (place * 100 >= 95 * timed) AS p95_ms,
       min(delay) FILTER (place * 100 >= 99 * timed) AS p99_ms, max(delay) AS max_ms
FROM r GROUP BY feed, day
