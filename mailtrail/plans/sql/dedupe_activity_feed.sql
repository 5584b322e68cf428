SELECT activity_id, activity_at, activity_type, contact_id, message_id, delivery_id, bounce_type,
       landed_at
FROM (SELECT *, row_number() OVER (PARTITION BY activity_id ORDER BY landed_at) AS rn
      FROM activity_feed)
WHERE rn = 1
