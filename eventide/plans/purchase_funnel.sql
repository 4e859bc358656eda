-- Shoppers per item who viewed it, carted it since their first view, and bought it since that cart.
WITH v AS (SELECT item_id, user_id, min(ts_sec) AS viewed FROM user_behavior WHERE behavior = 'pv' GROUP BY ALL),
c AS (
    SELECT v.*, (SELECT min(ts_sec) FROM user_behavior b WHERE b.behavior = 'cart' AND b.item_id = v.item_id
                 AND b.user_id = v.user_id AND b.ts_sec >= viewed) AS carted
    FROM v
)
SELECT item_id, count(*) AS viewers, count(carted) AS carters,
       count(*) FILTER (EXISTS (SELECT 1 FROM user_behavior b WHERE b.behavior = 'buy' AND b.item_id = c.item_id
                                AND b.user_id = c.user_id AND b.ts_sec >= carted)) AS buyers
FROM c GROUP BY item_id
