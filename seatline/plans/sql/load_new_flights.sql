WITH old AS (SELECT * FROM flights WHERE departure_date < DATE '2026-05-01'),
new AS (SELECT * FROM flights WHERE NOT coalesce(departure_date < DATE '2026-05-01', false)),
chk AS (
  SELECT n.id AS former_id,
         len(list_filter([
           n.flight_number IS NULL, n.airline IS NULL, n.origin IS NULL, n.destination IS NULL,
           n.departure_time IS NULL, n.arrival_time IS NULL, n.departure_date IS NULL, n.total_seats IS NULL,
           n.available_seats IS NULL, n.price IS NULL, n.status IS NULL,
           length(n.flight_number) > 10, length(n.airline) > 100, length(n.origin) > 3, length(n.destination) > 3,
           n.total_seats <= 0, n.available_seats < 0, n.price <= 0,
           n.status NOT IN ('SCHEDULED', 'DEPARTED', 'CANCELLED', 'COMPLETED')
         ], lambda x: coalesce(x, false))) > 0 AS broken,
         n.flight_number, n.departure_date
  FROM new n),
dec AS (
  SELECT former_id, CASE
    WHEN broken
      OR EXISTS (SELECT 1 FROM old o WHERE o.flight_number = c.flight_number AND o.departure_date = c.departure_date)
      OR EXISTS (SELECT 1 FROM chk e WHERE e.flight_number = c.flight_number AND e.departure_date = c.departure_date
                 AND e.former_id < c.former_id AND NOT e.broken)
    THEN 'REJECTED' ELSE 'INSERTED' END AS outcome
  FROM chk c)
SELECT former_id, outcome,
       CASE WHEN outcome = 'INSERTED' THEN
         (SELECT coalesce(max(id), 0) FROM old)
         + row_number() OVER (PARTITION BY outcome ORDER BY former_id) END AS id
FROM dec
