WITH p AS (SELECT request_id, received_at, trim(body, E' \t\r\n') AS b FROM booking_posts),
j AS (SELECT request_id, received_at, b,
             coalesce(json_valid(b), false) AS valid FROM p),
t AS (SELECT request_id, received_at,
             CASE WHEN valid THEN json_type(b) END AS top,
             CASE WHEN valid THEN json_type(b, '$.flight_id') END AS t_f,
             CASE WHEN valid THEN json_type(b, '$.passenger_name') END AS t_n,
             CASE WHEN valid THEN json_type(b, '$.passenger_email') END AS t_e,
             CASE WHEN valid THEN json_type(b, '$.seat_count') END AS t_s,
             CASE WHEN valid THEN json_extract_string(b, '$.flight_id') END AS flight_id,
             CASE WHEN valid THEN json_extract_string(b, '$.passenger_name') END AS passenger_name,
             CASE WHEN valid THEN json_extract_string(b, '$.passenger_email') END AS passenger_email,
             CASE WHEN valid THEN TRY_CAST(json_extract_string(b, '$.seat_count') AS INTEGER) END AS seat_count
      FROM j),
u AS (SELECT *, coalesce(top = 'OBJECT' AND t_f = 'VARCHAR' AND t_n = 'VARCHAR' AND t_e = 'VARCHAR'
                         AND t_s IN ('BIGINT', 'UBIGINT') AND seat_count IS NOT NULL
                         AND regexp_matches(passenger_email, '(?s).@.'), false) AS usable FROM t)
SELECT request_id, received_at, CASE WHEN usable THEN 'OK' ELSE 'MALFORMED' END AS status,
       CASE WHEN usable THEN flight_id END AS flight_id,
       CASE WHEN usable THEN passenger_name END AS passenger_name,
       CASE WHEN usable THEN passenger_email END AS passenger_email,
       CASE WHEN usable THEN seat_count END AS seat_count
FROM u
