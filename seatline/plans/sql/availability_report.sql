WITH c AS (SELECT DISTINCT * FROM call_attempts),
top AS (SELECT call_id, max(attempt_num) AS top FROM c GROUP BY 1),
calls AS (SELECT c.call_id, min(c.client_id) AS client_id, min(c.ts) AS first_ts,
                 count(DISTINCT c.attempt_num) AS attempts, arg_max(c.code, c.attempt_num) AS final_code,
                 CAST(floor((epoch_us(max(c.ts)) - epoch_us(min(c.ts))) / 1000) AS BIGINT) AS elapsed_ms,
                 count(DISTINCT c.attempt_num) > 3 AS too_many,
                 coalesce(bool_or(c.attempt_num < top.top AND c.code NOT IN ('UNAVAILABLE', 'DEADLINE_EXCEEDED')), false) AS bad_retry
          FROM c JOIN top USING (call_id) GROUP BY c.call_id)
SELECT CAST(date_trunc('month', first_ts) AS DATE) AS month, count(*) AS calls,
       count(*) FILTER (WHERE final_code IN ('UNAVAILABLE', 'DEADLINE_EXCEEDED')) AS failed,
       1 - count(*) FILTER (WHERE final_code IN ('UNAVAILABLE', 'DEADLINE_EXCEEDED')) / count(*) AS availability,
       1 - count(*) FILTER (WHERE final_code IN ('UNAVAILABLE', 'DEADLINE_EXCEEDED')) / count(*) >= 0.999 AS target_met
FROM calls GROUP BY 1
