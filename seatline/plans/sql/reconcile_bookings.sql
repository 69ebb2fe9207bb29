WITH a AS (SELECT booking_id AS txt, count(*) AS n, sum(seat_count) AS held,
                  arg_min(seat_count, id) AS one_seats, arg_min(flight_id, id) AS one_flight
           FROM seat_reservations WHERE status = 'ACTIVE' GROUP BY 1),
b AS (SELECT CAST(id AS VARCHAR) AS txt, status, seats, flight_id FROM bookings),
j AS (SELECT coalesce(b.txt, a.txt) AS booking_id, b.txt IS NULL AS orphan, b.status, b.seats, b.flight_id,
             coalesce(a.n, 0) AS n, coalesce(a.held, 0) AS held, a.one_seats, a.one_flight
      FROM b FULL OUTER JOIN a ON a.txt = b.txt),
k AS (SELECT *,
             CASE WHEN regexp_full_match(trim(one_flight), '[+-]?[0-9]+') THEN TRY_CAST(trim(one_flight) AS BIGINT) END AS hf,
             CASE WHEN regexp_full_match(trim(flight_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(flight_id) AS BIGINT) END AS bf
      FROM j)
SELECT booking_id,
       CASE WHEN orphan THEN 'ORPHAN_HOLD'
            WHEN status = 'CANCELLED' AND n > 0 THEN 'CANCELLED_STILL_HELD'
            WHEN status = 'CONFIRMED' AND n = 0 THEN 'MISSING_HOLD'
            WHEN n > 1 THEN 'DUPLICATE_HOLD'
            WHEN n = 1 AND coalesce(one_seats <> seats OR
                 CASE WHEN hf IS NOT NULL AND bf IS NOT NULL THEN hf <> bf ELSE one_flight <> flight_id END, false)
                 THEN 'MISMATCH'
            ELSE 'OK' END AS status,
       CAST(n AS BIGINT) AS active_holds, CAST(held AS BIGINT) AS held_seats
FROM k
