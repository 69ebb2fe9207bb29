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
a AS (SELECT da.*, pl.channels FROM da JOIN pl USING (notification_id)),
sms AS (SELECT notification_id, sent_at, channels FROM a WHERE channel = 'sms'),
cand AS (SELECT s.notification_id, s.sent_at, c.ch FROM sms s, (SELECT unnest(['push', 'email']) AS ch) c
         WHERE list_contains(s.channels, c.ch)),
chk AS (SELECT cand.notification_id, cand.sent_at, cand.ch,
               count(x.result) FILTER (WHERE x.result = 'SUCCESS') AS ok,
               count(x.result) FILTER (WHERE x.result <> 'SUCCESS') AS f,
               count(x.result) FILTER (WHERE x.result <> 'SUCCESS' AND NOT x.retryable) AS ff
        FROM cand LEFT JOIN a x ON x.notification_id = cand.notification_id AND x.channel = cand.ch
                              AND x.ts < cand.sent_at
        GROUP BY cand.notification_id, cand.sent_at, cand.ch),
early AS (SELECT notification_id, bool_or(NOT (ok = 0 AND (ff > 0 OR f >= 3))) AS e FROM chk GROUP BY 1),
flags AS (SELECT notification_id, count(*) FILTER (WHERE result = 'SUCCESS') > 1 AS ss,
                 bool_or(NOT list_contains(channels, channel)) AS op FROM a GROUP BY 1)
SELECT f.notification_id, f.ss AS second_success, f.op AS off_plan, coalesce(e.e, false) AS early_sms
FROM flags f LEFT JOIN early e USING (notification_id)
WHERE f.ss OR f.op OR coalesce(e.e, false)
