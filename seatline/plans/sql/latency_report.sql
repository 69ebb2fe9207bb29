WITH n AS (SELECT DISTINCT ON (notification_id) * FROM notifications),
da AS (SELECT notification_id, channel, attempt_num, provider, sent_at, ts, result, return_code, retryable FROM (
      SELECT *, row_number() OVER (PARTITION BY notification_id, channel, attempt_num
                                   ORDER BY ts, sent_at, result NULLS LAST, provider NULLS LAST, return_code NULLS LAST) AS rn
      FROM delivery_attempts) WHERE rn = 1),
won AS (SELECT notification_id, min(ts) AS t FROM da WHERE result = 'SUCCESS' GROUP BY 1),
l AS (SELECT n.kind, (epoch_us(n.enqueued_at) - epoch_us(n.accepted_at)) / 1000.0 AS e,
             (epoch_us(won.t) - epoch_us(n.accepted_at)) / 1000.0 AS s
      FROM n LEFT JOIN won USING (notification_id)),
la AS (SELECT * FROM l UNION ALL SELECT 'ALL', e, s FROM l)
SELECT kind, quantile_cont(e, 0.95) AS enqueue_p95_ms, quantile_cont(e, 0.99) AS enqueue_p99_ms,
       quantile_cont(s, 0.95) AS success_p95_ms, quantile_cont(s, 0.99) AS success_p99_ms,
       quantile_cont(e, 0.95) < 200 AS enqueue_target_met
FROM la GROUP BY kind
