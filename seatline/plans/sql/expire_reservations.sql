SELECT h.id, h.flight_id, h.booking_id, h.seat_count
FROM seat_reservations h
WHERE h.status = 'ACTIVE' AND h.expires_at <= TIMESTAMP '2026-03-01 00:00:00'
  AND NOT EXISTS (SELECT 1 FROM bookings b WHERE CAST(b.id AS VARCHAR) = h.booking_id AND b.status = 'CONFIRMED')
