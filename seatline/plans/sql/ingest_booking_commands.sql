WITH c AS (SELECT DISTINCT ON (seq) * FROM booking_commands)
SELECT seq, CAST(ts AS DATE) AS day,
       len(p) = 0 AS ok, p AS problems
FROM (SELECT seq, ts, list_sort(list_distinct(list_filter([
        CASE WHEN op IS NULL OR op NOT IN ('CREATE', 'CANCEL') THEN 'bad_op' END,
        CASE WHEN op = 'CANCEL' AND (flight_id IS NOT NULL OR passenger_name IS NOT NULL
             OR passenger_email IS NOT NULL OR seat_count IS NOT NULL) THEN 'cancel_payload' END,
        CASE WHEN op = 'CREATE' AND (flight_id IS NULL OR passenger_name IS NULL
             OR passenger_email IS NULL OR seat_count IS NULL) THEN 'missing_field' END
      ], lambda x: x IS NOT NULL))) AS p FROM c)
