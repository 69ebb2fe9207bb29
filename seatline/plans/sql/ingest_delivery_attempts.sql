WITH d AS (SELECT DISTINCT * FROM delivery_attempts),
k AS (SELECT DISTINCT notification_id FROM notifications),
p AS (SELECT d.*, list_sort(list_distinct(list_filter([
        CASE WHEN d.channel NOT IN ('push', 'email', 'sms') THEN 'bad_channel' END,
        CASE WHEN d.result NOT IN ('SUCCESS', 'FAIL', 'TIMEOUT') THEN 'bad_result' END,
        CASE WHEN d.attempt_num < 1 THEN 'bad_attempt_num' END,
        CASE WHEN k.notification_id IS NULL THEN 'unknown_notification' END,
        CASE WHEN d.ts < d.sent_at THEN 'ts_before_sent' END
      ], lambda x: x IS NOT NULL))) AS problems
      FROM d LEFT JOIN k ON k.notification_id = d.notification_id)
SELECT * FROM p WHERE len(problems) > 0
