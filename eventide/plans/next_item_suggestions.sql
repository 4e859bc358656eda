WITH views AS (
  SELECT item_id, lead(item_id) OVER (PARTITION BY user_id ORDER BY ts_sec, seq) AS next_item_id
  FROM user_behavior WHERE behavior = 'pv'
), steps AS (
  SELECT item_id, next_item_id, count(*) AS steps FROM views WHERE item_id <> next_item_id GROUP BY ALL
)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY steps DESC, next_item_id) AS INT) AS rank,
       next_item_id, steps
FROM steps QUALIFY rank <= 3
