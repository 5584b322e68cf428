SELECT * FROM activity_feed
WHERE activity_at >= TIMESTAMP '2024-03-01 00:00:00' AND activity_at < TIMESTAMP '2024-03-08 00:00:00'
  AND activity_type IN ('send', 'open', 'click', 'bounce', 'unsubscribe')
