SELECT 'notifications' AS table_name,
       count(*) FILTER (WHERE accepted_at >= TIMESTAMPTZ '2026-03-17 00:00:00+00') AS kept,
       count(*) FILTER (WHERE NOT (accepted_at >= TIMESTAMPTZ '2026-03-17 00:00:00+00')) AS removed
FROM notifications
UNION ALL
SELECT 'delivery_attempts', count(*) FILTER (WHERE ts >= TIMESTAMPTZ '2026-03-17 00:00:00+00'),
       count(*) FILTER (WHERE NOT (ts >= TIMESTAMPTZ '2026-03-17 00:00:00+00')) FROM delivery_attempts
UNION ALL
SELECT 'call_attempts', count(*) FILTER (WHERE ts >= TIMESTAMPTZ '2026-03-17 00:00:00+00'),
       count(*) FILTER (WHERE NOT (ts >= TIMESTAMPTZ '2026-03-17 00:00:00+00')) FROM call_attempts
