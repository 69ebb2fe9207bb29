SELECT 'flights' AS table_name, 'id' AS key_name, CAST(id AS VARCHAR) AS key_value, count(*) AS rows
FROM flights WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'flights', 'flight_number,departure_date', flight_number || '|' || strftime(departure_date, '%Y-%m-%d'), count(*)
FROM flights WHERE flight_number IS NOT NULL AND departure_date IS NOT NULL
GROUP BY flight_number, departure_date HAVING count(*) > 1
UNION ALL
SELECT 'bookings', 'id', CAST(id AS VARCHAR), count(*) FROM bookings WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'seat_reservations', 'id', CAST(id AS VARCHAR), count(*) FROM seat_reservations WHERE id IS NOT NULL
GROUP BY id HAVING count(*) > 1
