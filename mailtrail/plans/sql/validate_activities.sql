SELECT *,
       CASE WHEN contact_id IS NULL OR contact_id IN ('', '0') THEN 'no_contact_id'
            WHEN message_id IS NULL OR message_id IN ('', '0') THEN 'no_message_id'
            WHEN delivery_id IS NULL OR delivery_id IN ('', '0') THEN 'no_delivery_id'
       END AS reject_reason
FROM activity_feed
