WITH n AS (SELECT DISTINCT ON (notification_id) * FROM notifications),
da AS (SELECT notification_id, channel, attempt_num, provider, sent_at, ts, result, return_code, retryable FROM (
      SELECT *, row_number() OVER (PARTITION BY notification_id, channel, attempt_num
                                   ORDER BY ts, sent_at, result NULLS LAST, provider NULLS LAST, return_code NULLS LAST) AS rn
      FROM delivery_attempts) WHERE rn = 1),
w AS (SELECT notification_id, count(*) AS c FROM da WHERE result = 'SUCCESS' GROUP BY 1)
SELECT campaign_id, user_id, count(*) AS notifications, coalesce(sum(w.c), 0) AS successes
FROM n LEFT JOIN w USING (notification_id)
WHERE kind = 'MARKETING' AND campaign_id IS NOT NULL
GROUP BY campaign_id, user_id HAVING coalesce(sum(w.c), 0) <> 1
