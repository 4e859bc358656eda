-- Count-and-flush with threshold 1: every row emits (1, n).
SELECT key, seq AS last_seq, 1::BIGINT AS count, n::BIGINT AS sum FROM counter_ticks
