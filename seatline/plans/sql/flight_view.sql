SELECT CAST(id AS VARCHAR) AS id, flight_number, airline,
       {'origin': origin, 'destination': destination} AS route,
       departure_time, arrival_time, total_seats, available_seats, price,
       CASE WHEN status IN ('SCHEDULED', 'DEPARTED', 'CANCELLED', 'COMPLETED') THEN status
            ELSE 'FLIGHT_STATUS_UNSPECIFIED' END AS status
FROM flights
