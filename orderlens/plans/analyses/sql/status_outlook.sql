WITH RECURSIVE statuses AS (SELECT unnest(['Green', 'Yellow', 'Red', 'Red-Black']) AS status),
rated AS (
    SELECT DISTINCT material, week_start_date, status
    FROM vulnerability
    JOIN statuses USING (status)
    WHERE horizon_offset = 0
),
moves AS (
    SELECT a.status, b.status AS next_status, count(*) / sum(count(*)) OVER (PARTITION BY a.status) AS chance
    FROM rated a
    JOIN rated b ON b.material = a.material AND b.week_start_date = a.week_start_date + 7
    GROUP BY a.status, b.status
),
chances AS (
    SELECT * FROM moves
    UNION ALL
    SELECT status, status, if(status IN (SELECT status FROM moves), 0, 1) FROM statuses
),
outlook AS (
    SELECT 0 AS weeks_ahead, status, count(material)::DOUBLE AS expected_skus
    FROM statuses
    LEFT JOIN (SELECT * FROM rated WHERE week_start_date = (SELECT max(week_start_date) FROM rated)) USING (status)
    GROUP BY status
    UNION ALL
    SELECT weeks_ahead + 1, next_status, sum(expected_skus * chance)
    FROM outlook
    JOIN chances USING (status)
    WHERE weeks_ahead < 13
    GROUP BY weeks_ahead, next_status
)
SELECT * FROM outlook
