WITH da AS (SELECT notification_id, channel, attempt_num, provider, sent_at, ts, result, return_code, retryable FROM (
      SELECT *, row_number() OVER (PARTITION BY notification_id, channel, attempt_num
                                   ORDER BY ts, sent_at, result NULLS LAST, provider NULLS LAST, return_code NULLS LAST) AS rn
      FROM delivery_attempts) WHERE rn = 1)
SELECT channel, provider, result, return_code,
       CAST(4 - bit_count(CAST(grouping(channel, provider, result, return_code) AS INTEGER)) AS INTEGER) AS level,
       count(*) AS attempts, count(*) FILTER (WHERE result = 'SUCCESS') AS successes,
       count(*) FILTER (WHERE result = 'SUCCESS') / count(*) AS success_rate
FROM da GROUP BY ROLLUP (channel, provider, result, return_code)
