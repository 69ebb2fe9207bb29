WITH r AS (SELECT DISTINCT booking_id FROM booking_commands WHERE op = 'CANCEL')
SELECT r.booking_id, b.id IS NOT NULL AS found, b.flight_id, b.passenger_name, b.passenger_email,
       b.seats AS seat_count, b.total_price, b.status, b.created_at
FROM r LEFT JOIN bookings b ON b.id = r.booking_id
