WITH n AS (SELECT DISTINCT ON (notification_id) * FROM notifications),
p AS (SELECT user_id, lower(trim(preferred_channel, e' \t\n\r\f\x0B')) AS pref,
             list_transform(coalesce(disabled_channels, []), lambda x: lower(trim(x, e' \t\n\r\f\x0B'))) AS dis,
             list_transform(coalesce(muted_kinds, []), lambda x: upper(trim(x, e' \t\n\r\f\x0B'))) AS muted FROM preferences),
j AS (SELECT n.notification_id, n.user_id, n.kind, p.pref, coalesce(p.dis, []) AS dis, coalesce(p.muted, []) AS muted
      FROM n LEFT JOIN p USING (user_id)),
k AS (SELECT * FROM j WHERE kind = 'TRANSACTIONAL' OR NOT coalesce(list_contains(muted, kind), false)),
b AS (SELECT *, list_filter(['push', 'email', 'sms'], lambda c: NOT coalesce(list_contains(dis, c), false)) AS base FROM k),
m AS (SELECT *, CASE WHEN pref IN ('push', 'email') AND list_contains(base, pref)
                     THEN list_concat([pref], list_filter(base, lambda c: c <> pref)) ELSE base END AS plan FROM b),
pl AS (SELECT notification_id, kind,
              CASE WHEN len(plan) > 0 THEN plan WHEN kind = 'TRANSACTIONAL' THEN ['push', 'email'] END AS channels
       FROM m WHERE len(plan) > 0 OR kind = 'TRANSACTIONAL')
SELECT notification_id, kind, channels FROM pl
