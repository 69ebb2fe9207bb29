WITH n AS (SELECT DISTINCT ON (notification_id) * FROM notifications),
b AS (SELECT user_id, accepted_at, CAST(accepted_at AS DATE) AS day FROM n),
d AS (SELECT day, count(*) AS notifications, count(DISTINCT user_id) AS users FROM b GROUP BY 1),
pk AS (SELECT day, max(c) AS peak FROM (SELECT day, date_trunc('second', accepted_at) AS s, count(*) AS c
                                         FROM b GROUP BY 1, 2) GROUP BY 1),
m AS (SELECT CAST(date_trunc('month', day) AS DATE) AS month, count(DISTINCT user_id) AS mu FROM b GROUP BY 1)
SELECT d.day, d.notifications, d.users, d.notifications / 86400.0 AS mean_per_second, pk.peak AS peak_per_second,
       d.notifications / d.users AS per_user, m.mu AS month_users
FROM d JOIN pk USING (day) JOIN m ON m.month = CAST(date_trunc('month', d.day) AS DATE)
