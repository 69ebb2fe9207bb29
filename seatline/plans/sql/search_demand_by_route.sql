WITH g AS (SELECT origin, destination, date, count(*) AS searches FROM searches GROUP BY ALL)
SELECT g.origin, g.destination, g.date, g.searches,
       (SELECT count(*) FROM flights f
         WHERE f.origin = g.origin AND f.destination = g.destination
           AND (g.date IS NULL OR f.departure_date = g.date)) AS flights
FROM g
