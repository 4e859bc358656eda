-- Running line count and latest event time per shopper, in arrival order.
SELECT seq, user_id,
       count(*) OVER (PARTITION BY user_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_count,
       max(ts_sec) OVER (PARTITION BY user_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_max_ts
FROM user_behavior
