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
da AS (SELECT notification_id, channel, attempt_num, provider, sent_at, ts, result, return_code, retryable FROM (
      SELECT *, row_number() OVER (PARTITION BY notification_id, channel, attempt_num
                                   ORDER BY ts, sent_at, result NULLS LAST, provider NULLS LAST, return_code NULLS LAST) AS rn
      FROM delivery_attempts) WHERE rn = 1),
st AS (SELECT notification_id, channel,
              count(*) FILTER (WHERE result = 'SUCCESS') AS s,
              count(*) FILTER (WHERE result <> 'SUCCESS') AS f,
              count(*) FILTER (WHERE result <> 'SUCCESS' AND NOT retryable) AS ff
       FROM da GROUP BY ALL),
ex AS (SELECT notification_id, channel, s = 0 AND (ff > 0 OR f >= 3) AS exhausted FROM st),
steps AS (SELECT notification_id, generate_subscripts(channels, 1) AS pos, unnest(channels) AS ch FROM pl),
nx AS (SELECT s.notification_id, min(s.pos) FILTER (WHERE NOT coalesce(ex.exhausted, false)) AS np
       FROM steps s LEFT JOIN ex ON ex.notification_id = s.notification_id AND ex.channel = s.ch GROUP BY 1),
won AS (SELECT notification_id, first(channel ORDER BY ts, channel) AS ch FROM da WHERE result = 'SUCCESS' GROUP BY 1)
SELECT pl.notification_id,
       CASE WHEN won.ch IS NOT NULL THEN 'DELIVERED' WHEN nx.np IS NULL THEN 'EXHAUSTED'
            WHEN nx.np = 1 THEN 'PENDING' ELSE upper(pl.channels[nx.np - 1]) || '_FAILED' END AS state,
       CASE WHEN won.ch IS NOT NULL THEN won.ch ELSE pl.channels[nx.np] END AS channel
FROM pl LEFT JOIN nx USING (notification_id) LEFT JOIN won USING (notification_id)
