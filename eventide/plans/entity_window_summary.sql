-- Per name and 1-second event-time window of the timed topic: count, first and last event time.
WITH m AS (
    SELECT topic, partition, "offset", timestamp, CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS txt
    FROM entity_messages
),
v AS (SELECT *, coalesce(CASE WHEN json_valid(txt) THEN json_type(txt) = 'OBJECT' END, false) AS is_valid FROM m),
dec AS (
    SELECT topic, partition, "offset", timestamp, is_valid,
           CASE WHEN is_valid THEN TRY_CAST(coalesce(txt->>'$.id', '0') AS INTEGER) END AS id,
           CASE WHEN is_valid THEN txt->>'$.message' END AS message,
           CASE WHEN is_valid THEN txt->>'$.name' END AS name,
           CASE WHEN is_valid THEN TRY_CAST(txt->>'$.create_time' AS BIGINT) END AS create_time
    FROM v
)
SELECT name, make_timestamp(s * 1000) AS window_start, make_timestamp((s + 1000) * 1000) AS window_end,
       count(*) AS count, min(create_time) AS first_ms, max(create_time) AS last_ms, s + 999 AS window_last_ms
FROM (SELECT name, create_time, create_time // 1000 * 1000 AS s FROM dec
      WHERE topic = 'entity-timed' AND is_valid AND create_time IS NOT NULL)
GROUP BY name, s
