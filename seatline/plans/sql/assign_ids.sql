SELECT request_id,
       (SELECT coalesce(max(id), 0) FROM bookings) + row_number() OVER (ORDER BY received_at, request_id) AS booking_id
FROM booking_posts
