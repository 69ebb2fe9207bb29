WITH a AS (SELECT * FROM read_parquet('{location}/delivery_attempts.parquet', file_row_number = true))
SELECT notification_id, channel, attempt_num, provider, sent_at, ts, result, return_code, retryable
FROM (SELECT *, row_number() OVER (PARTITION BY notification_id, channel, attempt_num ORDER BY file_row_number) AS rn FROM a)
WHERE rn = 1
