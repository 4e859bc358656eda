-- Logins from another place than the same user's previous one, at most an hour apart.
WITH m AS (
    SELECT *, max(epoch_us(delivered_at)) OVER (PARTITION BY correlation_id ORDER BY delivery_seq
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier,
           coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS is_valid
    FROM login_messages
),
d AS (
    SELECT delivery_seq,
           CASE WHEN is_valid THEN body->>'$.id' END AS login_id,
           CASE WHEN is_valid THEN body->>'$.userId' END AS user_id,
           CASE WHEN is_valid THEN body->>'$.address' END AS address,
           CASE WHEN is_valid THEN try_strptime(body->>'$.loginTime', '%b %d, %Y %I:%M:%S %p') END AS login_time
    FROM m WHERE correlation_id IS NULL OR earlier IS NULL OR epoch_us(delivered_at) - earlier > 3600000000
),
p AS (
    SELECT *, lag(delivery_seq) OVER w AS previous_seq, lag(address) OVER w AS previous_address, lag(login_time) OVER w AS previous_time
    FROM d WHERE user_id IS NOT NULL AND address IS NOT NULL AND login_time IS NOT NULL
    WINDOW w AS (PARTITION BY user_id ORDER BY delivery_seq)
)
SELECT * FROM p WHERE address <> previous_address AND abs(epoch_us(login_time) - epoch_us(previous_time)) <= 3600000000
