WITH a AS (SELECT * FROM read_parquet('{location}/delivery_attempts.parquet', file_row_number = true)),
k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY notification_id, channel, attempt_num ORDER BY file_row_number) AS rn FROM a)
      WHERE rn = 1)
SELECT time_bucket(INTERVAL 1 MINUTE, ts) AS window_start, channel, count(*) AS attempts,
       count(*) FILTER (WHERE result = 'SUCCESS') AS successes,
       avg((epoch_us(ts) - epoch_us(sent_at)) / 1000.0) AS avg_latency_ms
FROM k GROUP BY ALL
