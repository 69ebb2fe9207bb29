WITH c AS (SELECT DISTINCT * FROM call_attempts),
top AS (SELECT call_id, max(attempt_num) AS top FROM c GROUP BY 1),
calls AS (SELECT c.call_id, min(c.client_id) AS client_id, min(c.ts) AS first_ts,
                 count(DISTINCT c.attempt_num) AS attempts, arg_max(c.code, c.attempt_num) AS final_code,
                 CAST(floor((epoch_us(max(c.ts)) - epoch_us(min(c.ts))) / 1000) AS BIGINT) AS elapsed_ms,
                 count(DISTINCT c.attempt_num) > 3 AS too_many,
                 coalesce(bool_or(c.attempt_num < top.top AND c.code NOT IN ('UNAVAILABLE', 'DEADLINE_EXCEEDED')), false) AS bad_retry
          FROM c JOIN top USING (call_id) GROUP BY c.call_id),
o AS (SELECT client_id, call_id, first_ts, final_code = 'OK' AS ok,
             final_code IN ('UNAVAILABLE', 'DEADLINE_EXCEEDED') AS failed FROM calls),
r AS (SELECT *, coalesce(sum(CASE WHEN ok THEN 1 ELSE 0 END) OVER (PARTITION BY client_id ORDER BY first_ts, call_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS run FROM o),
f AS (SELECT *, row_number() OVER (PARTITION BY client_id, run ORDER BY first_ts, call_id) AS k FROM r WHERE failed),
g AS (SELECT client_id, run, min(first_ts) AS started_at, max(first_ts) FILTER (WHERE k = 5) AS tripped_at,
             count(*) AS failures FROM f GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT g.client_id, g.started_at, g.tripped_at, e.first_ts AS ended_at, g.failures
FROM g LEFT JOIN r e ON e.client_id = g.client_id AND e.run = g.run AND e.ok
