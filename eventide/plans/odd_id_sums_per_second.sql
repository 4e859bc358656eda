-- Per 1-second window of arrival time, sum and count of ids per odd sync-topic id.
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
SELECT make_timestamp(s * 1000) AS window_start, make_timestamp((s + 1000) * 1000) AS window_end,
       id, sum(id)::BIGINT AS id_sum, count(*) AS rows
FROM (SELECT (epoch_us(timestamp) // 1000) // 1000 * 1000 AS s, id FROM dec
      WHERE topic = 'entity-sync' AND is_valid AND id % 2 <> 0)
GROUP BY s, id
