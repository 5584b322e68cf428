SELECT activity_id, CAST(sent_at AS DATE) AS day, first_landed_at, contact_id, message_id,
       delivery_id, sent_at, activity_type
FROM @include(accepted_facts) f
WHERE first_landed_at >= CAST(CAST(sent_at AS DATE) + INTERVAL 1 DAY AS TIMESTAMP) + INTERVAL 2 HOUR
