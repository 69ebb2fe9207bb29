WITH n AS (SELECT DISTINCT ON (notification_id) * FROM notifications)
SELECT first(notification_id ORDER BY accepted_at, notification_id) AS notification_id, user_id, campaign_id,
       min(accepted_at) AS accepted_at
FROM n WHERE kind = 'MARKETING' AND campaign_id IS NOT NULL GROUP BY user_id, campaign_id
