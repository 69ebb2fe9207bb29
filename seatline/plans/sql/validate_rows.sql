WITH f AS (
  SELECT 'flights' AS table_name, id, list_sort(list_distinct(list_filter([
    CASE WHEN id IS NULL THEN 'not_null:id' END,
    CASE WHEN flight_number IS NULL THEN 'not_null:flight_number' END,
    CASE WHEN airline IS NULL THEN 'not_null:airline' END,
    CASE WHEN origin IS NULL THEN 'not_null:origin' END,
    CASE WHEN destination IS NULL THEN 'not_null:destination' END,
    CASE WHEN departure_time IS NULL THEN 'not_null:departure_time' END,
    CASE WHEN arrival_time IS NULL THEN 'not_null:arrival_time' END,
    CASE WHEN departure_date IS NULL THEN 'not_null:departure_date' END,
    CASE WHEN total_seats IS NULL THEN 'not_null:total_seats' END,
    CASE WHEN available_seats IS NULL THEN 'not_null:available_seats' END,
    CASE WHEN price IS NULL THEN 'not_null:price' END,
    CASE WHEN status IS NULL THEN 'not_null:status' END,
    CASE WHEN length(flight_number) > 10 THEN 'length:flight_number' END,
    CASE WHEN length(airline) > 100 THEN 'length:airline' END,
    CASE WHEN length(origin) > 3 THEN 'length:origin' END,
    CASE WHEN length(destination) > 3 THEN 'length:destination' END,
    CASE WHEN total_seats <= 0 THEN 'check:total_seats' END,
    CASE WHEN available_seats < 0 THEN 'check:available_seats' END,
    CASE WHEN price <= 0 THEN 'check:price' END,
    CASE WHEN status NOT IN ('SCHEDULED', 'DEPARTED', 'CANCELLED', 'COMPLETED') THEN 'check:status' END
  ], lambda x: x IS NOT NULL))) AS violations
  FROM flights),
b AS (
  SELECT 'bookings' AS table_name, id, list_sort(list_distinct(list_filter([
    CASE WHEN id IS NULL THEN 'not_null:id' END,
    CASE WHEN flight_id IS NULL THEN 'not_null:flight_id' END,
    CASE WHEN passenger_name IS NULL THEN 'not_null:passenger_name' END,
    CASE WHEN passenger_email IS NULL THEN 'not_null:passenger_email' END,
    CASE WHEN seats IS NULL THEN 'not_null:seats' END,
    CASE WHEN total_price IS NULL THEN 'not_null:total_price' END,
    CASE WHEN status IS NULL THEN 'not_null:status' END,
    CASE WHEN length(flight_id) > 100 THEN 'length:flight_id' END,
    CASE WHEN length(passenger_name) > 100 THEN 'length:passenger_name' END,
    CASE WHEN length(passenger_email) > 100 THEN 'length:passenger_email' END,
    CASE WHEN seats <= 0 THEN 'check:seats' END,
    CASE WHEN total_price <= 0 THEN 'check:total_price' END,
    CASE WHEN status NOT IN ('CONFIRMED', 'CANCELLED') THEN 'check:status' END
  ], lambda x: x IS NOT NULL))) AS violations
  FROM bookings),
s AS (
  SELECT 'seat_reservations' AS table_name, id, list_sort(list_distinct(list_filter([
    CASE WHEN id IS NULL THEN 'not_null:id' END,
    CASE WHEN flight_id IS NULL THEN 'not_null:flight_id' END,
    CASE WHEN booking_id IS NULL THEN 'not_null:booking_id' END,
    CASE WHEN seat_count IS NULL THEN 'not_null:seat_count' END,
    CASE WHEN status IS NULL THEN 'not_null:status' END,
    CASE WHEN expires_at IS NULL THEN 'not_null:expires_at' END,
    CASE WHEN length(flight_id) > 100 THEN 'length:flight_id' END,
    CASE WHEN length(booking_id) > 100 THEN 'length:booking_id' END,
    CASE WHEN seat_count <= 0 THEN 'check:seat_count' END,
    CASE WHEN status NOT IN ('ACTIVE', 'RELEASED', 'EXPIRED') THEN 'check:status' END
  ], lambda x: x IS NOT NULL))) AS violations
  FROM seat_reservations)
SELECT * FROM f WHERE len(violations) > 0
UNION ALL SELECT * FROM b WHERE len(violations) > 0
UNION ALL SELECT * FROM s WHERE len(violations) > 0
