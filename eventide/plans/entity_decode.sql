-- Every topic message decoded into entity fields, flagged when the value is not a JSON object.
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
SELECT topic, partition, "offset", is_valid, id, message, name, create_time FROM dec
