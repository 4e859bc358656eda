-- Distinct shoppers per first day and number of days later.
WITH a AS (SELECT user_id, floor(ts_sec / 86400.0)::INTEGER AS day FROM user_behavior),
f AS (SELECT user_id, min(day) AS first_day FROM a GROUP BY user_id)
SELECT DATE '1970-01-01' + first_day AS first_day, day - first_day AS days_later, count(DISTINCT user_id) AS shoppers
FROM a JOIN f USING (user_id) GROUP BY ALL
