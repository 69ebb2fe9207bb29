SELECT s.search_id, f.id AS flight_id
FROM searches s JOIN flights f
  ON s.origin = f.origin AND s.destination = f.destination
 AND (s.date IS NULL OR s.date = f.departure_date)
