-- For each analysed login: the user's records, those other than its own, and their distinct places.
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
h AS (SELECT id, user_id, address FROM login_history WHERE user_id IS NOT NULL),
c AS (
    SELECT lg.*,
        (SELECT count(*) FROM h WHERE h.user_id = lg.user_id) AS history_rows,
        (SELECT count(*) FROM h WHERE h.user_id = lg.user_id AND (lg.id IS NULL OR h.id <> lg.id)) AS other_rows,
        (SELECT count(DISTINCT h.address) + max(CASE WHEN h.address IS NULL THEN 1 ELSE 0 END) FROM h
          WHERE h.user_id = lg.user_id AND (lg.id IS NULL OR h.id <> lg.id)) AS other_places,
        (SELECT count(*) FROM h WHERE h.user_id = lg.user_id AND (lg.id IS NULL OR h.id <> lg.id)
           AND h.address IS NOT DISTINCT FROM lg.address) AS same_place_rows
    FROM lg
)
SELECT delivery_seq, id AS login_id, user_id, history_rows, other_rows, coalesce(other_places, 0) AS other_places FROM c
