WITH n AS (SELECT DISTINCT ON (notification_id) * FROM notifications),
p AS (SELECT user_id, list_transform(coalesce(muted_kinds, []), lambda x: upper(trim(x, e' \t\n\r\f\x0B'))) AS muted FROM preferences)
SELECT n.notification_id, n.user_id, n.kind FROM n LEFT JOIN p USING (user_id)
WHERE n.kind = 'TRANSACTIONAL' OR NOT coalesce(list_contains(p.muted, n.kind), false)
