-- Running count, min, max and average of age per address in delivery order.
WITH v AS (
    SELECT *, coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS is_valid
    FROM login_messages
),
dec AS (
    SELECT delivery_seq, correlation_id, delivered_at, is_valid,
           CASE WHEN is_valid THEN body->>'$.id' END AS id,
           CASE WHEN is_valid THEN body->>'$.userId' END AS user_id,
           CASE WHEN is_valid THEN body->>'$.address' END AS address,
           CASE WHEN is_valid THEN try_strptime(body->>'$.loginTime', '%b %d, %Y %I:%M:%S %p') END AS login_time,
           CASE WHEN is_valid THEN body->>'$.email' END AS email,
           CASE WHEN is_valid THEN body->>'$.ip' END AS ip,
           CASE WHEN is_valid THEN TRY_CAST(body->>'$.age' AS INTEGER) END AS age
    FROM v
),
d AS (
    SELECT *, max(epoch_us(delivered_at)) OVER (PARTITION BY correlation_id ORDER BY delivery_seq
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_us
    FROM dec
),
lg AS (
    SELECT * FROM d
    WHERE is_valid AND (correlation_id IS NULL OR prev_us IS NULL OR epoch_us(delivered_at) - prev_us > 3600000000)
),
w AS (SELECT *, count(age) OVER p AS running_count, min(age) OVER p AS running_min, max(age) OVER p AS running_max,
             sum(age) OVER p AS s FROM lg
      WINDOW p AS (PARTITION BY address ORDER BY delivery_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT delivery_seq, address, age, running_count, running_min, running_max,
       CASE WHEN running_count > 0 THEN s::DOUBLE / running_count END AS running_avg
FROM w
