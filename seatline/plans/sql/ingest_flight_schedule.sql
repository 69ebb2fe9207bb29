WITH d AS (SELECT flight_number, departure_date, count(*) AS n FROM flights
           WHERE flight_number IS NOT NULL AND departure_date IS NOT NULL GROUP BY ALL),
v AS (
  SELECT f.id, list_sort(list_distinct(list_filter([
    CASE WHEN f.id IS NULL THEN 'not_null:id' END,
    CASE WHEN f.flight_number IS NULL THEN 'not_null:flight_number' END,
    CASE WHEN f.airline IS NULL THEN 'not_null:airline' END,
    CASE WHEN f.origin IS NULL THEN 'not_null:origin' END,
    CASE WHEN f.destination IS NULL THEN 'not_null:destination' END,
    CASE WHEN f.departure_time IS NULL THEN 'not_null:departure_time' END,
    CASE WHEN f.arrival_time IS NULL THEN 'not_null:arrival_time' END,
    CASE WHEN f.departure_date IS NULL THEN 'not_null:departure_date' END,
    CASE WHEN f.total_seats IS NULL THEN 'not_null:total_seats' END,
    CASE WHEN f.available_seats IS NULL THEN 'not_null:available_seats' END,
    CASE WHEN f.price IS NULL THEN 'not_null:price' END,
    CASE WHEN f.status IS NULL THEN 'not_null:status' END,
    CASE WHEN length(f.flight_number) > 10 THEN 'length:flight_number' END,
    CASE WHEN length(f.airline) > 100 THEN 'length:airline' END,
    CASE WHEN length(f.origin) > 3 THEN 'length:origin' END,
    CASE WHEN length(f.destination) > 3 THEN 'length:destination' END,
    CASE WHEN f.total_seats <= 0 THEN 'check:total_seats' END,
    CASE WHEN f.available_seats < 0 THEN 'check:available_seats' END,
    CASE WHEN f.price <= 0 THEN 'check:price' END,
    CASE WHEN f.status NOT IN ('SCHEDULED', 'DEPARTED', 'CANCELLED', 'COMPLETED') THEN 'check:status' END,
    CASE WHEN d.n > 1 THEN 'unique:flight_number,departure_date' END
  ], lambda x: x IS NOT NULL))) AS violations
  FROM flights f LEFT JOIN d ON d.flight_number = f.flight_number AND d.departure_date = f.departure_date)
SELECT id, len(violations) = 0 AS ok, violations FROM v
