-- Count-and-flush with threshold 3: each full run of three rows per key emits (3, sum).
WITH r AS (SELECT key, seq, n, row_number() OVER (PARTITION BY key ORDER BY seq) AS rn FROM counter_ticks)
SELECT key, max(seq) AS last_seq, count(*) AS count, sum(n)::BIGINT AS sum
FROM r GROUP BY key, (rn - 1) // 3 HAVING count(*) = 3
