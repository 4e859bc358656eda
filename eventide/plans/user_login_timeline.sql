-- Each user's recorded logins, newest first, ties by id.
SELECT user_id, count(*) AS login_count,
       list({'login_time': login_time, 'id': id, 'address': address, 'ip': ip} ORDER BY login_time DESC, id) AS logins
FROM login_history WHERE user_id IS NOT NULL GROUP BY user_id
