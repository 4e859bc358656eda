-- Event time of each behaviour line in milliseconds, as a timestamp and as text.
SELECT seq, ts_sec * 1000 AS event_ms, make_timestamp(ts_sec * 1000000) AS event_ts,
       strftime(make_timestamp(ts_sec * 1000000), '%Y-%m-%d %H:%M:%S.%g') AS event_text
FROM user_behavior
