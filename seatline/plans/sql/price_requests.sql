WITH c AS (SELECT DISTINCT ON (seq) * FROM booking_commands WHERE op = 'CREATE'),
k AS (SELECT c.*, CASE WHEN regexp_full_match(trim(flight_id), '[+-]?[0-9]+')
                       THEN TRY_CAST(trim(flight_id) AS BIGINT) END AS fk FROM c),
j AS (SELECT k.seq, k.flight_id, k.seat_count, k.fk, f.id AS fid, f.status AS fstatus,
             TRY_CAST(CAST(f.price AS HUGEINT) * k.seat_count AS BIGINT) AS total
      FROM k LEFT JOIN flights f ON f.id = k.fk)
SELECT seq,
       CASE WHEN flight_id IS NULL OR seat_count IS NULL THEN 'MALFORMED'
            WHEN fk IS NULL THEN 'INVALID_FLIGHT_ID'
            WHEN fid IS NULL THEN 'FLIGHT_NOT_FOUND'
            WHEN fstatus <> 'SCHEDULED' THEN 'NOT_SCHEDULED'
            WHEN total IS NULL THEN 'INVALID_ROW'
            ELSE 'PRICED' END AS outcome,
       CASE WHEN flight_id IS NOT NULL AND seat_count IS NOT NULL AND fk IS NOT NULL AND fid IS NOT NULL
                 AND fstatus = 'SCHEDULED' THEN total END AS total_price
FROM j
