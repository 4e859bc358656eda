WITH marked AS (
  SELECT *, CASE WHEN ts_sec - lag(ts_sec) OVER w <= 1800 THEN 0 ELSE 1 END AS begins
  FROM user_behavior WINDOW w AS (PARTITION BY user_id ORDER BY ts_sec, seq)
), numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY user_id ORDER BY ts_sec, seq) AS visit FROM marked
)
SELECT user_id, to_timestamp(min(ts_sec)) AS session_start, to_timestamp(max(ts_sec)) AS session_end,
       count(*) AS events, count(DISTINCT item_id) AS items,
       count(*) FILTER (behavior = 'pv') AS views, count(*) FILTER (behavior = 'buy') AS buys
FROM numbered GROUP BY user_id, visit
