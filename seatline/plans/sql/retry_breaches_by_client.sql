WITH c AS (SELECT DISTINCT * FROM call_attempts),
top AS (SELECT call_id, max(attempt_num) AS top FROM c GROUP BY 1),
calls AS (SELECT c.call_id, min(c.client_id) AS client_id, min(c.ts) AS first_ts,
                 count(DISTINCT c.attempt_num) > 3 AS too_many,
                 coalesce(bool_or(c.attempt_num < top.top AND c.code NOT IN ('UNAVAILABLE', 'DEADLINE_EXCEEDED')), false) AS bad_retry
          FROM c JOIN top USING (call_id) GROUP BY c.call_id)
SELECT client_id, CAST(first_ts AS DATE) AS day, count(*) AS calls,
       count(*) FILTER (WHERE too_many) AS too_many,
       count(*) FILTER (WHERE bad_retry) AS bad_retry,
       count(*) FILTER (WHERE too_many OR bad_retry) AS breaching_calls
FROM calls GROUP BY 1, 2
