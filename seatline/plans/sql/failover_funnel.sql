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
       FROM m WHERE len(plan) > 0 OR kind = 'TRANSACTIONAL'),
da AS (SELECT notification_id, channel, attempt_num, ts, result FROM (
      SELECT *, row_number() OVER (PARTITION BY notification_id, channel, attempt_num
                                   ORDER BY ts, sent_at, result NULLS LAST, provider NULLS LAST, return_code NULLS LAST) AS rn
      FROM delivery_attempts) WHERE rn = 1),
won AS (SELECT notification_id, first(channel ORDER BY ts, channel) AS ch FROM da WHERE result = 'SUCCESS' GROUP BY 1),
steps AS (SELECT notification_id, kind, generate_subscripts(channels, 1) AS position, unnest(channels) AS channel FROM pl),
tried AS (SELECT da.notification_id, pl.kind, da.channel, count(*) AS attempts,
                 nullif(list_position(pl.channels, da.channel), 0) AS position
          FROM da JOIN pl USING (notification_id) GROUP BY da.notification_id, pl.kind, da.channel, pl.channels),
rows AS (
  SELECT kind, position, channel, notification_id, false AS is_try, 0 AS attempts FROM steps
  UNION ALL
  SELECT kind, position, channel, notification_id, true AS is_try, attempts FROM tried)
SELECT r.kind, CAST(r.position AS INTEGER) AS position, r.channel,
       count(*) FILTER (WHERE NOT r.is_try) AS planned,
       count(*) FILTER (WHERE r.is_try) AS attempted,
       count(*) FILTER (WHERE r.is_try AND won.ch = r.channel) AS delivered,
       CAST(sum(r.attempts) AS BIGINT) AS attempts
FROM rows r LEFT JOIN won USING (notification_id)
GROUP BY r.kind, r.position, r.channel
