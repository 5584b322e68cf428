SELECT 'half_open' AS mode, * FROM activity_feed
WHERE activity_at >= TIMESTAMP '2024-02-10 00:00:00' AND activity_at < TIMESTAMP '2024-02-11 00:00:00'
UNION ALL
SELECT 'closed', * FROM activity_feed
WHERE activity_at BETWEEN TIMESTAMP '2024-02-10 00:00:00' AND TIMESTAMP '2024-02-11 00:00:00'
UNION ALL
SELECT 'any_closed', * FROM activity_feed
WHERE activity_at BETWEEN TIMESTAMP '2024-02-10 00:00:00' AND TIMESTAMP '2024-02-11 00:00:00'
   OR landed_at BETWEEN TIMESTAMP '2024-02-10 00:00:00' AND TIMESTAMP '2024-02-11 00:00:00'
