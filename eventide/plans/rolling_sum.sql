-- Running sum of n per key in arrival order, with the key's first label.
SELECT seq, key, n,
       sum(n) OVER (PARTITION BY key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS running_sum,
       first_value(label) OVER (PARTITION BY key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS first_label
FROM counter_ticks
