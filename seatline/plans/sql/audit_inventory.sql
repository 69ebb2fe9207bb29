WITH h AS (SELECT CASE WHEN regexp_full_match(trim(flight_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(flight_id) AS BIGINT) END AS fk,
                  seat_count FROM seat_reservations WHERE status = 'ACTIVE'),
held AS (SELECT fk, sum(seat_count) AS held FROM h WHERE fk IS NOT NULL GROUP BY 1)
SELECT f.id AS flight_id, f.available_seats, CAST(coalesce(held.held, 0) AS BIGINT) AS held_seats,
       f.total_seats AS expected, CAST(f.available_seats + coalesce(held.held, 0) - f.total_seats AS BIGINT) AS drift
FROM flights f LEFT JOIN held ON held.fk = f.id
