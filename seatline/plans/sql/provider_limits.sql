WITH a AS (SELECT row_number() OVER () AS n, * FROM (
             SELECT DISTINCT ON (notification_id, channel, attempt_num) provider, sent_at, ts, result FROM delivery_attempts
             ORDER BY notification_id, channel, attempt_num, ts, sent_at, result, provider NULLS LAST, return_code NULLS LAST)
           WHERE provider IS NOT NULL),
l AS (SELECT a.n, a.provider, a.result, (epoch_us(a.ts) - epoch_us(a.sent_at)) / 1000.0 AS ms, 1 + count(o.n) AS load
      FROM a LEFT JOIN a o ON o.provider = a.provider AND o.n <> a.n AND o.sent_at <= a.sent_at AND o.ts > a.sent_at
      GROUP BY ALL)
SELECT provider, load, count(*) AS attempts, count(*) FILTER (result <> 'SUCCESS') AS failures,
       count(*) FILTER (result <> 'SUCCESS') / count(*) AS failure_rate,
       quantile_cont(ms, 0.95) AS p95_ms, quantile_cont(ms, 0.99) AS p99_ms
FROM l GROUP BY provider, load
