WITH n AS (SELECT DISTINCT ON (notification_id) * FROM notifications),
r AS (SELECT notification_id, kind,
             row_number() OVER (PARTITION BY user_id, CAST(accepted_at AS DATE), kind = 'TRANSACTIONAL'
                                ORDER BY accepted_at, notification_id) AS rn
      FROM n)
SELECT notification_id, CASE WHEN kind = 'TRANSACTIONAL' OR rn <= 3 THEN 'ADMITTED' ELSE 'DEFERRED' END AS decision
FROM r
