SELECT 'activity' AS feed, activity_type AS type, CAST(activity_at AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS total, max(activity_at) AS last_event_at
FROM @include(dedupe_activity_feed) d
WHERE activity_type IN ('send', 'open', 'click', 'bounce', 'unsubscribe')
  AND activity_at >= TIMESTAMP '2024-01-01 00:00:00' AND activity_at < TIMESTAMP '2024-04-30 00:00:00'
GROUP BY 1, 2, 3
UNION ALL
SELECT 'delivery', 'forwardtoafriend', CAST(start AS DATE),
       CAST(count(DISTINCT delivery_id) AS BIGINT), max(start)
FROM delivery_feed
WHERE type = 'forwardtoafriend' AND delivery_id IS NOT NULL AND delivery_id <> ''
  AND start >= TIMESTAMP '2024-01-01 00:00:00' AND start < TIMESTAMP '2024-04-30 00:00:00'
GROUP BY 1, 2, 3
