SELECT passenger_email,
       CAST(row_number() OVER (PARTITION BY passenger_email ORDER BY id DESC) AS INTEGER) AS position,
       CAST(id AS VARCHAR) AS id, flight_id, passenger_name, seats AS seat_count, total_price, status, created_at
FROM bookings
