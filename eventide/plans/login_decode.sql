-- Every delivery decoded into login fields, flagged when the body is not a JSON object.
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
)
SELECT delivery_seq, is_valid, id, user_id, address, login_time, email, ip, age FROM dec
