SELECT a.*, m.message_name
FROM activity_feed a LEFT JOIN messages m ON a.message_id = m.message_id
