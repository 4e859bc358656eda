WITH carts AS (
  SELECT user_id, item_id, max(ts_sec) AS c FROM user_behavior WHERE behavior = 'cart' GROUP BY ALL
)
SELECT user_id, item_id, to_timestamp(c) AS carted_at
FROM carts
WHERE c + 86400 < (SELECT max(ts_sec) FROM user_behavior)
  AND NOT EXISTS (SELECT 1 FROM user_behavior b WHERE b.behavior = 'buy' AND b.user_id = carts.user_id
                  AND b.item_id = carts.item_id AND b.ts_sec BETWEEN c AND c + 86400)
