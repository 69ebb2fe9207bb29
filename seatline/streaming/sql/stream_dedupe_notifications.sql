WITH n AS (SELECT * FROM read_parquet('{location}/notifications.parquet', file_row_number = true)),
once AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY notification_id ORDER BY file_row_number) AS rn FROM n)
         WHERE rn = 1),
camp AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id, campaign_id ORDER BY file_row_number) AS rk
                        FROM once WHERE kind = 'MARKETING' AND campaign_id IS NOT NULL) WHERE rk = 1)
SELECT notification_id, user_id, kind, campaign_id, accepted_at FROM once
WHERE NOT (kind = 'MARKETING' AND campaign_id IS NOT NULL)
UNION ALL
SELECT notification_id, user_id, kind, campaign_id, accepted_at FROM camp
