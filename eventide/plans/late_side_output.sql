-- Timed entity records whose window had expired when they arrived.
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
),
k AS (
    SELECT partition, "offset", timestamp, name AS key, create_time AS event_ms, id AS value
    FROM dec WHERE topic = 'entity-timed' AND is_valid AND create_time IS NOT NULL
),
w AS (
    SELECT *, max(event_ms) OVER (ORDER BY timestamp, partition, "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000 AS wm,
           (event_ms // 3000) * 3000 AS ws
    FROM k
),
s AS (
    SELECT *, CASE WHEN wm IS NULL OR wm < ws + 2999 THEN 'on_time'
                   WHEN wm < ws + 2999 + 3000 THEN 'late_accepted' ELSE 'too_late' END AS status
    FROM w
),
r AS (
    SELECT partition, "offset", timestamp, key, event_ms, value, ws, status,
           CASE WHEN status <> 'too_late' THEN
               sum(CASE WHEN status <> 'too_late' THEN value END) OVER (
                   PARTITION BY key, ws ORDER BY timestamp, partition, "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT
           END AS trigger_sum
    FROM s
)
SELECT partition, "offset", key, event_ms, value FROM r WHERE status = 'too_late'
