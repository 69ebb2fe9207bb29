WITH da AS (SELECT notification_id, channel, attempt_num, provider, sent_at, ts, result, return_code, retryable FROM (
      SELECT *, row_number() OVER (PARTITION BY notification_id, channel, attempt_num
                                   ORDER BY ts, sent_at, result NULLS LAST, provider NULLS LAST, return_code NULLS LAST) AS rn
      FROM delivery_attempts) WHERE rn = 1),
won AS (SELECT notification_id, first(channel ORDER BY ts, channel) AS ch, min(ts) AS t
        FROM da WHERE result = 'SUCCESS' GROUP BY 1)
SELECT date_trunc('hour', t) AS hour, count(*) AS delivered, count(*) FILTER (WHERE ch = 'sms') AS by_sms,
       count(*) FILTER (WHERE ch = 'sms') / count(*) AS share,
       count(*) FILTER (WHERE ch = 'sms') / count(*) > 0.05 AS alert
FROM won GROUP BY 1
