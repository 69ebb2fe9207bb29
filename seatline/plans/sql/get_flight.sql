WITH r AS (SELECT DISTINCT flight_id AS requested_id FROM booking_commands WHERE flight_id IS NOT NULL),
k AS (SELECT requested_id,
             CASE WHEN regexp_full_match(trim(requested_id), '[+-]?[0-9]+')
                  THEN TRY_CAST(trim(requested_id) AS BIGINT) END AS key
      FROM r)
SELECT k.requested_id,
       CASE WHEN k.key IS NULL THEN 'INVALID_ID' WHEN f.id IS NULL THEN 'NOT_FOUND' ELSE 'FOUND' END AS outcome,
       f.id AS flight_id
FROM k LEFT JOIN (SELECT DISTINCT id FROM flights) f ON f.id = k.key
