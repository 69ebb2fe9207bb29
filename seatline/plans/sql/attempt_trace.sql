WITH n AS (SELECT DISTINCT ON (notification_id) * FROM notifications),
da AS (SELECT notification_id, channel, attempt_num, provider, sent_at, ts, result, return_code, retryable FROM (
      SELECT *, row_number() OVER (PARTITION BY notification_id, channel, attempt_num
                                   ORDER BY ts, sent_at, result NULLS LAST, provider NULLS LAST, return_code NULLS LAST) AS rn
      FROM delivery_attempts) WHERE rn = 1),
j AS (SELECT n.correlation_id, da.*, lower(trim(p.preferred_channel, e' \t\n\r\f\x0B')) AS pref
      FROM da JOIN n USING (notification_id) LEFT JOIN preferences p ON p.user_id = n.user_id),
r AS (SELECT *, row_number() OVER (PARTITION BY correlation_id ORDER BY ts, channel, attempt_num, notification_id) AS step,
             row_number() OVER (PARTITION BY correlation_id, channel ORDER BY ts, channel, attempt_num, notification_id) AS nth
      FROM j)
SELECT correlation_id, notification_id, CAST(step AS INTEGER) AS step, channel, attempt_num, result,
       CASE WHEN nth > 1 THEN 'retry' WHEN step > 1 THEN 'failover'
            WHEN channel = pref THEN 'preferred' ELSE 'default' END AS reason
FROM r
