SELECT CAST(id AS VARCHAR) AS id, flight_id, passenger_name, passenger_email, seats AS seat_count,
       total_price, status, created_at
FROM bookings
