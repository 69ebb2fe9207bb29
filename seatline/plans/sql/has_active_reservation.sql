WITH ids AS (SELECT DISTINCT booking_id FROM booking_commands),
a AS (SELECT booking_id AS txt, count(*) AS n FROM seat_reservations WHERE status = 'ACTIVE' GROUP BY 1)
SELECT ids.booking_id, coalesce(a.n, 0) > 0 AS has_active, coalesce(a.n, 0) AS active_holds
FROM ids LEFT JOIN a ON a.txt = CAST(ids.booking_id AS VARCHAR)
